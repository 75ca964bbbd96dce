"""A stored star schema that the change feed brings up to date, with keys that never change.

The folder holds the dimensions and one table of titles. A title's row has its facts and the keys of
its genres, countries and actors, so that replacing the row replaces its fact and bridge rows at
once. Members are only ever added to a dimension: a key that was handed out stays with its member,
and new members get the next ones.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcatalog.operators.dimensional import first_seen_keys, lookup_key, sorted_keys
from starcatalog.plans import catalog as cat
from starcatalog.plans import changes as chg
from starcatalog.plans import keyed_store
from starcatalog.workspace import stored

# Per list of a title: its dimension, the columns of key and name, and how its mentions are read.
LISTS = {
    "fato_titulo_genero": ("dim_genero", "id_genero", "genero", cat.genre_mentions),
    "fato_titulo_pais": ("dim_pais", "id_pais", "pais", cat.country_mentions),
    "fato_titulo_elenco": ("dim_elenco", "id_ator", "ator", cat.cast_mentions),
}
MICROS_A_DAY = 86_400_000_000


class StarStore:
    """The star schema stored in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.titles_dir = f"{self.folder}/titles"

    def dimension(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def table(self, name: str) -> DataFrame:
        """One of the nine tables of the star schema, as it stands."""
        if name.startswith("dim_"):
            return self.dimension(name)
        titles = keyed_store.read(self.spark, self.titles_dir).where("NOT deleted")
        if name == "fato_titulos":
            return titles.select(*cat.FACT_COLUMNS)
        return titles.select("show_id", F.explode(name).alias(LISTS[name][1]))

    def load(self, raw: DataFrame, as_of: str | dt.date | Column | None = None) -> None:
        """Build the star schema from the raw catalog, unless it is there already.

        The titles come last: a load that was stopped before them starts again.
        """
        if keyed_store.exists(self.spark, self.titles_dir):
            return
        star = cat.StarSchema(stored(cat.clean_titles(raw, as_of), "clean-titles"))
        for name in cat.TABLE_NAMES:
            if name.startswith("dim_"):
                getattr(star, name).write.mode("overwrite").parquet(f"{self.folder}/{name}")
        keyed_store.create(self._with_keys(star.clean), self.titles_dir)

    def apply(self, changes: DataFrame, as_of: str | dt.date | Column | None = None) -> None:
        """Bring the star schema up to date with a change feed, or any part of it.

        Only titles with newer changes than those already applied are touched.
        """
        moved = keyed_store.newer(chg.winning_changes(changes), self.titles_dir)
        change = ("w.changed_at", F.col("w.change_id").alias("last_change_id"), (F.col("w.op") == chg.DELETE).alias("deleted"))
        # The change's id takes the place of the position in the export: each title has its own.
        records = moved.select(F.col("w.change_id").alias(cat.ORDER_COL), "show_id", *(F.col(f"w.{c}").alias(c) for c in chg.VALUE_COLUMNS), *change)
        upserts = stored(cat.cleaned(records.where("NOT deleted"), as_of), "changed-records")
        self._add_members(upserts)
        rows = self._with_keys(upserts, keyed_store.CHANGE_COLUMNS)
        gone = records.where("deleted").select("show_id", *keyed_store.CHANGE_COLUMNS)
        keyed_store.replace(rows.unionByName(gone, allowMissingColumns=True), self.titles_dir)

    def _with_keys(self, clean: DataFrame, more: list[str] | None = None) -> DataFrame:
        """The fact columns of cleaned titles, and the keys of each list in the order of its cell."""
        out = cat.with_type_key(clean, self.dimension("dim_tipo")).withColumn("data_adicao", F.col("date_added_clean"))
        for name, (dim, key, value, mentions) in LISTS.items():
            keyed = lookup_key(mentions(clean), self.dimension(dim), value, key)
            in_order = F.array_sort(F.collect_list(F.struct("pos", key)))
            keys = keyed.groupBy(cat.ORDER_COL).agg(in_order.getField(key).alias(name))
            out = out.join(keys, cat.ORDER_COL, "left")
        return out.select(*cat.FACT_COLUMNS, *LISTS, *(more or []))

    def _add_members(self, clean: DataFrame) -> None:
        """Give members that no dimension has yet the next keys, by the order of the changes."""
        micros = clean.select(cat.ORDER_COL, F.unix_micros("changed_at").alias("_micros"))
        types = clean.select(cat.ORDER_COL, "type", F.lit(0).alias("pos")).where("type IS NOT NULL")
        found = [("dim_tipo", "id_tipo", "type", types), *((dim, key, value, mentions(clean)) for dim, key, value, mentions in LISTS.values())]
        for name, key, value, mentions in found:
            new = mentions.join(self.dimension(name), value, "left_anti").join(micros, cat.ORDER_COL)
            self._append(name, key, first_seen_keys(new, value, key, ("_micros", cat.ORDER_COL, "pos"), MICROS_A_DAY))
        dates = cat.dim_date(clean).drop("id_tempo").join(self.dimension("dim_tempo"), "data", "left_anti")
        self._append("dim_tempo", "id_tempo", sorted_keys(dates, "data", "id_tempo"))

    def _append(self, name: str, key: str, members: DataFrame) -> None:
        there = self.dimension(name)
        last = there.agg(F.max(key)).first()[0] or 0
        members = stored(members.withColumn(key, F.col(key) + F.lit(last)).select(*there.columns), "new-members")
        if not members.isEmpty():
            members.write.mode("append").parquet(f"{self.folder}/{name}")

    def members(self) -> DataFrame:
        """(dimensao, id, nome, n): every type, genre, country and actor with its number of rows in
        the fact or bridge, zero for members that no title names any more."""
        named = {"dim_tipo": ("id_tipo", "type"), **{dim: (key, value) for dim, key, value, _ in LISTS.values()}}
        members = (self.dimension(dim).select(F.lit(dim).alias("dimensao"), F.col(key).alias("id"), F.col(value).alias("nome")) for dim, (key, value) in named.items())
        # The keys of all dimensions are counted together, so the titles are read once.
        titles = keyed_store.read(self.spark, self.titles_dir).where("NOT deleted")
        keys = titles.select(F.array("id_tipo").alias("dim_tipo"), *(F.col(name).alias(LISTS[name][0]) for name in LISTS))
        used = keys.unpivot([], list(named), "dimensao", "ids").select("dimensao", F.explode("ids").alias("id"))
        n = used.groupBy("dimensao", "id").agg(F.count(F.lit(1)).alias("n"))
        return reduce(DataFrame.unionByName, members).join(n, ["dimensao", "id"], "left").select("dimensao", "id", "nome", F.coalesce("n", F.lit(0)).alias("n"))
