"""Shopper codes that are probably one person's."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def plain_form(code: str) -> F.Column:
    """The code without blanks, with a to z in upper case."""
    return F.translate(F.replace(F.col(code), F.lit(" "), F.lit("")), string.ascii_lowercase, string.ascii_uppercase)


def mistyped_forms(forms: DataFrame) -> DataFrame:
    """(form, meant): plain forms that are one wrong digit away from exactly one other, busier form.

    ``forms`` has (form, purchases, member).  Each form is listed once for each of its digits with
    that digit blotted out; two forms that agree in such a key differ in that digit alone, so ten
    forms at most share a key and no other pairs are ever looked at.
    """
    places = F.explode(F.when(F.length("form") > 0, F.sequence(F.lit(1), F.length("form")))).alias("place")
    keys = forms.select("form", "purchases", "member", places).where(F.substr("form", "place", F.lit(1)).between("0", "9"))
    rest = F.struct("place", F.overlay("form", F.lit("#"), "place").alias("text"))
    same = Window.partitionBy(rest)
    own = F.struct("form", "purchases")
    alike = keys.select(own.alias("own"), "member", F.count(F.lit(1)).over(same).alias("n"), F.min(own).over(same).alias("low"), F.max(own).over(same).alias("high"))
    other = F.when(F.col("low") == F.col("own"), F.col("high")).otherwise(F.col("low"))
    near = alike.where("n > 1").groupBy("own", "member").agg(F.sum(F.col("n") - 1).alias("others"), F.first(other).alias("other"))
    return near.where("others = 1 AND NOT member AND other.purchases > own.purchases").select(F.col("own.form").alias("form"), F.col("other.form").alias("meant"))


def shopper_code_links(purchases: DataFrame, members: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Codes that differ from the code of the person they belong to, with that code and the reason.

    Codes that differ only in blanks and case are one person's (``spelling``).  A code whose plain
    form no member has and that is one digit away from a single other form, with more purchases,
    was mistyped (``digit``).  With several forms one digit away nothing tells which was meant.
    """
    member, none = F.lit(True), F.lit(0).cast("bigint")
    seen = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases")).withColumn("member", ~member)
    seen = seen.unionByName(members.select("customer_id", none.alias("purchases"), member.alias("member")))
    seen = seen.unionByName(redemptions.select("customer_id", none.alias("purchases"), (~member).alias("member"))).where("customer_id IS NOT NULL")
    codes = seen.groupBy("customer_id").agg(F.sum("purchases").alias("purchases"), F.max("member").alias("member")).withColumn("form", plain_form("customer_id"))
    forms = codes.groupBy("form").agg(F.sum("purchases").alias("purchases"), F.max("member").alias("member"))
    linked = codes.select("customer_id", "form").join(mistyped_forms(forms), "form", "left")
    person = linked.select("customer_id", F.coalesce("meant", "form").alias("person_code"), F.when(F.col("meant").isNull(), "spelling").otherwise("digit").alias("reason"))
    return person.where("customer_id <> person_code")
