"""The models' inner steps against plain Python, on rows made up for the test."""

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm.ngrams import BITS, features
from tillroll.llm.site_quality import site_posteriors
from tillroll.llm.toxicity import label_model


def test_features_are_the_n_grams_of_each_text():
    rng = random.Random(3)
    batch = ["", " \n", "a", "é ü", "one two one two  one"] + ["".join(rng.choices("abc é\n", k=rng.randint(1, 60))) for _ in range(40)]
    plain = [[], [], [], []]
    for i, text in enumerate(batch):
        data = text.encode()
        padded = data + b"\n\n\n\n"
        words = re.findall(rb"[^\x20\x09-\x0D]+", data)
        plain[0] += [(i, padded[at : at + 3]) for at in range(len(data))]
        plain[1] += [(i, padded[at : at + 4]) for at in range(len(data))]
        plain[2] += [(i, w) for w in words]
        plain[3] += [(i, pair) for pair in zip(words, words[1:])]
    for kind, (expected, (owner, bucket)) in enumerate(zip(plain, features(batch), strict=True)):
        assert owner.tolist() == [i for i, _ in expected]
        assert set((bucket >> BITS).tolist()) == {kind}
        buckets = defaultdict(set)
        for (_, gram), at in zip(expected, bucket.tolist(), strict=True):
            buckets[gram].add(at)
        # One bucket for each n-gram, rarely shared with another.
        assert all(len(found) == 1 for found in buckets.values())
        assert len(set(bucket.tolist())) >= 0.98 * len(buckets)


def test_site_shares_equal_a_plain_computation(spark):
    rng = random.Random(4)
    sites = {"a": 0.9, "b": 0.2, None: 0.5, "tiny": 0.9}
    rows = []
    for host, level in sites.items():
        for path in ("x", "y", None):
            rows += [(host, path, min(max(rng.gauss(level, 0.1), 0.01), 0.99)) for _ in range(1 if host == "tiny" else rng.randint(5, 40))]

    def summed(key):
        groups = defaultdict(list)
        for row in rows:
            groups[key(row)].append(row[2])
        return {k: (len(v), math.fsum(v), math.fsum(p * (1 - p) for p in v) / len(v)) for k, v in groups.items()}

    def strength(groups, parent):
        n = sum(g[0] for g in groups.values())
        mean = math.fsum(g[1] for g in groups.values()) / n
        spread = math.fsum(g[0] * (g[1] / g[0] - parent(k)) ** 2 - g[2] for k, g in groups.items()) / n
        return min(max(mean * (1 - mean) / max(spread, 1e-4) - 1, 1), 1000)

    paths, hosts = summed(lambda r: r[:2]), summed(lambda r: r[0])
    # A site's noise is the plain average of its sections'.
    noise = {h: [g[2] for (host, _), g in paths.items() if host == h] for h in hosts}
    hosts = {h: (n, good, sum(noise[h]) / len(noise[h])) for h, (n, good, _) in hosts.items()}
    share = math.fsum(r[2] for r in rows) / len(rows)
    worth = strength(hosts, lambda _: share)
    host_share = {h: (good + worth * share) / (n + worth) for h, (n, good, _) in hosts.items()}
    path_worth = strength(paths, lambda k: host_share[k[0]])
    got = site_posteriors(spark.createDataFrame(rows, "host string, path string, p double")).collect()
    assert {(r.host, r.path) for r in got} == set(paths) and len(got) == len(paths)
    for r in got:
        assert r.n == paths[r.host, r.path][0] and r.good == pytest.approx(paths[r.host, r.path][1])
        assert r.host_share == pytest.approx(host_share[r.host]) and r.path_worth == pytest.approx(path_worth)
    # The site with three documents is drawn furthest towards all others.
    assert abs(host_share["tiny"] - share) < abs(host_share["a"] - share)


def made_up_votes(rates, size=6000, prior=0.2):
    """Independent voters that speak at known rates on harmless and on toxic texts."""
    rng = np.random.default_rng(6)
    toxic = rng.random(size) < prior
    return toxic, np.stack([rng.random(size) < np.where(toxic, high, low) for low, high in rates], axis=1).astype(float)


def test_label_model_finds_what_known_rates_give():
    rates = [(0.02, 0.7), (0.05, 0.6), (0.01, 0.5), (0.03, 0.8), (0.1, 0.6)]
    toxic, votes = made_up_votes(rates)
    got = label_model(votes, 0.2, np.ones(len(votes)))
    for pattern in {tuple(v) for v in votes.tolist()}:
        speaking = [math.prod(r[c] if v else 1 - r[c] for v, r in zip(pattern, rates)) for c in (0, 1)]
        exact = 0.2 * speaking[1] / (0.2 * speaking[1] + 0.8 * speaking[0])
        found = got[(votes == pattern).all(axis=1)]
        assert np.ptp(found) < 1e-9
        if abs(exact - 0.5) > 0.3:
            assert (found[0] >= 0.5) == (exact >= 0.5), pattern
    assert ((got >= 0.5) == toxic).mean() > 0.93


def test_an_echo_of_a_voter_adds_nothing():
    _, votes = made_up_votes([(0.02, 0.7), (0.05, 0.6), (0.01, 0.5), (0.03, 0.8)])
    alone = label_model(votes, 0.2, np.ones(len(votes)))
    echoed = label_model(np.c_[votes, votes[:, [0] * 5]], 0.2, np.ones(len(votes)))
    assert np.abs(alone - echoed).max() < 0.02
    assert label_model(np.zeros((3, 2)), 0.2, np.ones(3)).tolist() == [0.2] * 3
