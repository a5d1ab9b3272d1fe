"""Groups of product spellings that may mean one product, typing errors included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import composed_text
from orderlens.sources.catalog import stored_rows


def one_edit_links(forms: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all texts of ``form`` one edit apart.

    Texts that differ in one character are equal once it is deleted, so each text is
    filed under all texts that deleting one character leaves. Everything filed under
    the same rest and place is linked to the smallest text there, and a text that is
    itself such a rest to those that leave it. No other texts are compared.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("form"))).alias("at")
    cut = forms.where("form != ''").select("form", at).select(
        "form", "at", F.md5(F.concat(F.expr("left(form, at - 1)"), F.expr("substr(form, at + 1)")).cast("binary")).alias("rest")
    )
    replaced = cut.groupBy("rest", "at").agg(F.min("form").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    substitutions = cut.join(replaced, ["rest", "at"]).select("a", F.col("form").alias("b"))
    whole = forms.select(F.col("form").alias("a"), F.md5(F.col("form").cast("binary")).alias("rest"))
    insertions = whole.join(cut, "rest").select("a", F.col("form").alias("b"))
    return substitutions.unionByName(insertions).where("a != b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest text that each linked text is connected with. Columns: form, main.

    In each round a text takes the smallest main text among its neighbours, then that
    one's own; ends when nothing changes.
    """
    both = stored_rows(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "spelling_links")
    found = stored_rows(both.groupBy(F.col("a").alias("form")).agg(F.least(F.min("b"), F.first("a")).alias("main")), "spelling_groups")
    while True:
        near = both.join(found.select(F.col("form").alias("b"), "main"), "b").groupBy(F.col("a").alias("form")).agg(F.min("main").alias("near"))
        nearer = found.join(near, "form").select("form", F.col("main").alias("old"), F.least("main", "near").alias("step"))
        onward = found.select(F.col("form").alias("step"), F.col("main").alias("next"))
        following = stored_rows(nearer.join(onward, "step").select("form", "old", F.least("step", "next").alias("main")), "spelling_groups")
        found = following.select("form", "main")
        if following.where("old != main").isEmpty():
            return found


def product_spelling_groups(lines: DataFrame) -> DataFrame:
    """Product spellings connected by single typing errors.

    Two spellings are linked if, in composed Unicode form and without case and outer
    spaces, they are equal or one inserted, deleted or replaced character apart.

    Columns: product, n_lines, main_product (the group's most frequent spelling),
    n_spellings. Spellings without another one are left out.
    """
    counts = lines.where("product IS NOT NULL").groupBy("product").agg(F.count(F.lit(1)).alias("n_lines"))
    spelt = stored_rows(counts.withColumn("form", composed_text("product")), "product_spellings")
    groups = connected_groups(one_edit_links(spelt.select("form").distinct()))
    members = spelt.join(groups, "form", "left").withColumn("group", F.coalesce("main", "form"))
    mains = members.groupBy("group").agg(
        F.min(F.struct((-F.col("n_lines")).alias("n"), "product"))["product"].alias("main_product"), F.count(F.lit(1)).alias("n_spellings")
    )
    return members.join(mains.where("n_spellings > 1"), "group").select("product", "n_lines", "main_product", "n_spellings")
