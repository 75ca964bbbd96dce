"""Works that the catalog lists under several keys.

Two titles are one work if they agree in title, type and year, and in the director or an actor. Such
links may form chains, so a work is what links connect, however far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcatalog.functions.text import same_text
from starcatalog.operators.components import connected_components
from starcatalog.plans import catalog as cat
from starcatalog.workspace import stored

# Texts that equal nothing, and marks that keep actors and directors apart.
NOTHING = ["", cat.UNKNOWN.lower()]
ACTOR, DIRECTOR = "actor ", "director "


def same_works(raw: DataFrame) -> DataFrame:
    """(show_id, work_id, n_titles) for each kept title with a key.

    ``work_id`` is the first key of the title's work by code point, and ``n_titles`` the number of
    titles in it. Titles that share a trait are each linked to the first of them, so the links do
    not outgrow the titles.
    """
    titles = cat.standardized_titles(cat.filled_titles(cat.kept_titles(raw))).where("show_id IS NOT NULL")
    people = F.concat(F.transform(cat.list_tokens("cast"), lambda name: F.concat(F.lit(ACTOR), same_text(name))), F.array(F.concat(F.lit(DIRECTOR), same_text("director"))))
    titles = titles.select("show_id", same_text("title").alias("title"), same_text("type").alias("type"), "release_year", F.array_distinct(people).alias("people"))
    titles = stored(titles, "compared-titles")
    comparable = titles.where(~F.col("title").isin(NOTHING) & ~F.col("type").isin(NOTHING) & F.col("release_year").isNotNull())
    traits = comparable.withColumn("person", F.explode("people")).drop("people")
    traits = traits.where(~F.col("person").isin([role + text for role in (ACTOR, DIRECTOR) for text in NOTHING]))
    trait = ["title", "type", "release_year", "person"]
    shared = traits.groupBy(trait).agg(F.min("show_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = traits.join(stored(shared, "shared-traits"), trait).select(F.col("show_id").alias("a"), F.col("first").alias("b"))
    linked = stored(connected_components(links).select(F.col("node").alias("show_id"), F.col("root").alias("work_id")), "linked-titles")
    sizes = linked.groupBy("work_id").agg(F.count(F.lit(1)).alias("n_titles"))
    works = titles.select("show_id").join(linked.join(sizes, "work_id"), "show_id", "left")
    return works.select("show_id", F.coalesce("work_id", "show_id").alias("work_id"), F.coalesce("n_titles", F.lit(1)).cast("long").alias("n_titles"))
