import random

from tillroll.llm.leaks import LeakFinder, drop_leaks, edit_match, find_leaks


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_match_is_the_least_distance_to_any_part():
    rng = random.Random(1)
    for _ in range(300):
        item = bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 9)))
        text = bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 12)))
        parts = [(distance(item, text[a:b]), b) for b in range(len(text) + 1) for a in range(b + 1)]
        edits, end = edit_match(item, text)
        assert edits == min(parts)[0] and (edits, end) in parts


def prose(rng, n):
    return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 9))) for _ in range(n))


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
    return text


def test_recall_of_edited_copies_and_no_false_alarm():
    """Invented items with one edit in twenty characters, in invented documents."""
    rng = random.Random(7)
    items = [(i, prose(rng, rng.randint(12, 70))) for i in range(60)]
    finder = LeakFinder(items)
    docs, truth = [], []
    for i, text in items * 5:
        docs.append(prose(rng, 80) + ".\n" + edited(rng, text, len(text) // 20) + " " + prose(rng, 80))
        truth.append(i)
    clean = [prose(rng, 300) for _ in range(300)]
    found = [(doc, item) for doc, item, *_ in finder.find(docs + clean)]
    assert all(doc < len(docs) and truth[doc] == item for doc, item in found)
    assert len(set(found)) >= 0.95 * len(docs)


def test_every_copy_within_the_allowed_edits_is_found():
    """Invented items of all lengths with as many edits as allowed, against a search of every place."""
    rng = random.Random(11)
    items = [(i, prose(rng, 70)[: 32 + 11 * i]) for i in range(20)]
    docs = [prose(rng, 30) + rng.choice(["", " "]) + edited(rng, text, len(text) // 10) + prose(rng, 30) for _, text in items * 4]
    truth = {}
    for doc, text in enumerate(docs):
        for i, item in items:
            edits, _ = edit_match(item.encode(), text.encode())
            if edits <= len(item) // 10:
                truth[doc, i] = edits
    assert len(truth) >= len(docs)
    found = list(LeakFinder(items).find(docs))
    assert {(doc, i): edits for doc, i, edits, *_ in found} == truth and len(found) == len(truth)
    assert all(distance(items[i][1], docs[doc][a:b]) == edits for doc, i, edits, a, b in found)


def test_exact_copies_report_their_place(spark):
    rng = random.Random(3)
    item = "Où est " + prose(rng, 20)
    rows = [(1, "É " + item.upper().replace("OÙ", "Où") + " end", "a"), (2, None, "b"), (3, prose(rng, 50), None), (1, item, "a"), (4, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(9, item), (8, None), (7, "short"), (6, ""), (5, " \n")], "item_id int, text string")
    got = sorted(map(tuple, find_leaks(docs, items).collect()))
    assert got == [(1, 9, 0, 0, len(item)), (1, 9, 0, 2, 2 + len(item))]
    assert sorted(r.doc_id for r in drop_leaks(docs, items).collect()) == [2, 3, 4]
    assert find_leaks(docs, items.limit(0)).count() == 0 == find_leaks(docs.limit(0), items).count()
    assert drop_leaks(docs, items.limit(0)).count() == 5


def test_short_items_are_found_as_whole_words(spark):
    texts = ["Is 2+2 = 4?", "so: IS\t2+2 = 4? yes", "is 2+2 = 4?", "this 2+2 = 4?", "is 2+2 = 41", "is 2+2=4?", "é2+2", "2+2é 2+2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([("a", texts[0]), ("b", "2+2"), ("b2", "2+2"), (None, "x")], "item_id string, text string")
    got = {(r.doc_id, r.item_id): (r.edits, r.start, r.end) for r in find_leaks(docs, items).collect()}
    asked = {(0, "a"): (0, 0, 11), (1, "a"): (0, 4, 15), (2, "a"): (0, 0, 11)}
    sums = {0: 3, 1: 7, 2: 3, 3: 5, 4: 3, 5: 3, 7: 5}
    assert got == asked | {(doc, item): (0, at, at + 3) for doc, at in sums.items() for item in ("b", "b2")}
    assert drop_leaks(docs, items.where("item_id = 'a'")).count() == 5


def test_items_of_every_length_are_found_word_for_word():
    """Invented items cut to all lengths around the shortest that allows edits, and a very long text."""
    rng = random.Random(2)
    text = prose(rng, 12).replace(" ", "-")
    items = [(n, text[:n]) for n in range(1, 60)]
    docs = [f"{prose(rng, 9)} {item} {prose(rng, 9)}" for _, item in items] + [prose(rng, 200_000) + " " + text[:59] + " end"]
    found = {(doc, item) for doc, item, *_ in LeakFinder(items).find(docs)}
    assert {(n - 1, n) for n, _ in items} | {(59, 59)} <= found
