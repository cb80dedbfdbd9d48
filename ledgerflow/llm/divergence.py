"""How much the wording of a corpus differs between its sources.

Documents of one language and source are a *group*.  Each language keeps the
terms that enough of its documents hold.  A group gives every kept term a
smoothed share of its words, in billionths, and two groups differ in a term by
``(p - q)² / (p + q)`` of their shares.

Groups are compared in pairs, by their sorted (term id, count) arrays.  Each id
of the shorter array is sought in the longer one, which prices the terms that
both groups have, those that one has, and those that neither has.  The last all
cost the same, so an array holds only what its group uses.

To send an array to few places, groups are dealt into blocks and a task gets two
blocks, for all pairs between them.  Vocabularies are cut into slices, and a
task compares one slice, so its size is bounded however many terms and sources
there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import checkpoint_dir

# Documents of a language that must hold a term.
MIN_DOCS = 10
# Terms reported for each group.
TOP_TERMS = 10
# Added to every count.
SMOOTHING = 2
# Terms of one language in a slice, about, and groups in a block.
SLICE_TERMS = 1 << 17
BLOCK_GROUPS = 16
# Different terms that a counting task holds before it passes them on.
HELD_TERMS = 1 << 18
# Bytes of a text whose words are listed at once.
PART_BYTES = 1 << 20

_TERM = re.compile(rb"[a-z\x80-\xff]+")
_GAP = re.compile(rb"[^a-z\x80-\xff]")


def _terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, part by part."""
    content, begin = text.encode().lower(), 0  # bytes.lower() changes A-Z only
    while begin < len(content):
        gap = _GAP.search(content, begin + PART_BYTES)
        end = gap.start() if gap else len(content)
        yield _TERM.findall(content, begin, end)
        begin = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(uses), pa.string()), pa.array([source] * len(uses), pa.string()),
                 pa.array(list(uses), pa.binary()).cast(pa.string()), pa.array(uses.values(), pa.int64()),
                 pa.array([docs[term] for term in uses], pa.int64())],
                ["lang", "source", "term", "uses", "docs"])
        found.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            uses, docs = found.setdefault((lang, source), (Counter(), Counter()))
            held: set[bytes] = set()
            for terms in _terms(text):
                uses.update(terms)
                held.update(terms)
            docs.update(held)
        if sum(len(uses) for uses, _ in found.values()) > HELD_TERMS:
            yield from counted()
    yield from counted()


def _div(value: Column, by: Column) -> Column:
    return F.call_function("div", value, by)


def _share_of(count: Column, size: Column) -> Column:
    """``1 + floor(10⁹ count / size)`` for ``count <= size``, three digits at a time as the product may not fit."""
    whole, rest = F.lit(0), count
    for _ in range(3):
        whole, rest = whole * 1000 + _div(rest * 1000, size), (rest * 1000) % size
    return whole + 1


def _difference_of(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), p + q)


def _shares(count: np.ndarray | int, size: int) -> np.ndarray:
    whole, rest = 0, np.asarray(count, np.int64)
    for _ in range(3):
        whole, rest = whole * 1000 + rest * 1000 // size, rest * 1000 % size
    return whole + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class _Group:
    """One group's part of a slice: term ids in order, their shares, and the share of a term it doesn't use."""

    def __init__(self, source: str, size: int, ids: np.ndarray, uses: np.ndarray) -> None:
        self.source, self.ids = source, ids
        self.shares, self.unused = _shares(uses + SMOOTHING, size), _shares(SMOOTHING, size)

    def price(self, other: _Group) -> int:
        """What the terms that either group uses add to the price of as many unused ones."""
        short, long = sorted((self, other), key=lambda group: len(group.ids))
        place = np.searchsorted(long.ids, short.ids)
        both = np.append(long.ids, -1)[place] == short.ids
        alone = np.ones(len(long.ids), bool)
        alone[place[both]] = False
        price = (_difference(short.shares[both], long.shares[place[both]]).sum()
                 + _difference(short.shares[~both], long.unused).sum() + _difference(long.shares[alone], short.unused).sum())
        return int(price - (len(short.ids) + alone.sum()) * _difference(short.unused, long.unused))


def _price(left: pa.Table, right: pa.Table) -> pa.Table:
    blocks = [
        [_Group(source.as_py(), size.as_py(), counts.values.field("id").to_numpy(), counts.values.field("uses").to_numpy())
         for source, size, counts in zip(*(block.column(name) for name in ("source", "size", "counts")), strict=True)]
        for block in (left, right)]
    pairs = [(a, b) for a in blocks[0] for b in blocks[1] if a.source < b.source]
    return pa.table({
        "lang": pa.array([left.column("lang")[0].as_py()] * len(pairs), pa.string()),
        "source": pa.array([a.source for a, _ in pairs], pa.string()), "other": pa.array([b.source for _, b in pairs], pa.string()),
        "value": pa.array([a.price(b) for a, b in pairs], pa.int64())})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets each source apart.

    Part ``pair`` has a row for each other source of the language, with the
    difference over all kept terms.  Part ``term`` has the ``top_terms`` terms
    that the source uses more than its language does.  Ranks go by falling
    value, then by item.  Null ``text``, ``lang`` and ``source`` count as
    empty.  A group without terms is compared too; where a language keeps no
    term, differences are 0.  Repeated rows count each time; other columns are
    ignored; an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    # Counts move once, to where all counts of a term are.
    counted = (
        texts.mapInArrow(_count, "lang string, source string, term string, uses long, docs long").repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))
    used = (
        counted.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("uses").alias("lang_uses"), F.collect_list(F.struct("source", "uses")).alias("uses"))
        .where(F.col("docs") >= min_docs).withColumn("id", F.monotonically_increasing_id())
        .select("lang", "term", "id", "lang_uses", F.posexplode("uses").alias("place", "use"))
        .select("lang", "use.source", "term", "id", "use.uses", "lang_uses", "place").checkpoint())
    groups = _groups(texts, used).checkpoint()
    best = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    # Terms are ranked by themselves, so that only the best ones of each task move.
    return _pair_differences(used, groups).withColumn("rank", best).union(
        _own_terms(used, groups).withColumn("rank", best).where(F.col("rank") <= top_terms))


def _groups(texts: DataFrame, used: DataFrame) -> DataFrame:
    """Every group with its block, its language's number of kept terms, and what the smoothed counts of both sum to."""
    sizes = used.groupBy("lang", "source").agg(F.sum("uses").alias("size"), F.count_if(F.col("place") == 0).alias("terms"))
    languages = sizes.groupBy("lang").agg(F.sum("size").alias("lang_size"), F.sum("terms").alias("terms"))
    smoothed = (F.greatest(F.col(size) + SMOOTHING * F.col("terms"), F.lit(1)).alias(size) for size in ("size", "lang_size"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    return (
        texts.select("lang", "source").distinct()
        .join(sizes.drop("terms"), ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0)
        .select("lang", "source", "terms", *smoothed, F.floor(place / BLOCK_GROUPS).cast("int").alias("block")))


def _pair_differences(used: DataFrame, groups: DataFrame) -> DataFrame:
    slices = (groups.agg(F.max("terms")).first()[0] or 0) // SLICE_TERMS + 1
    last = groups.groupBy("lang").agg(F.max("block").alias("last"))
    counts = (
        used.groupBy("lang", "source", F.pmod("id", F.lit(slices)).alias("slice"))
        .agg(F.sort_array(F.collect_list(F.struct("id", "uses"))).alias("counts")))
    # Also groups that use none of a slice's terms are compared in it.
    arrays = (
        groups.join(last, "lang").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1))))
        .join(counts, ["lang", "source", "slice"], "left")
        .withColumn("counts", F.coalesce("counts", F.array().cast(counts.schema["counts"].dataType))))
    # Each pair of blocks is a task; a block also meets itself.
    columns, task = ["lang", "source", "size", "slice", "counts"], ["lang", "slice", "low", "high"]
    first = arrays.select(*columns, F.col("block").alias("low"), F.explode(F.sequence("block", "last")).alias("high"))
    second = arrays.select(*columns, F.explode(F.sequence(F.lit(0), "block")).alias("low"), F.col("block").alias("high"))
    second = second.toDF(*second.columns)  # columns of its own, to be grouped beside the first
    priced = (
        first.groupBy(*task).cogroup(second.groupBy(*task))
        .applyInArrow(_price, "lang string, source string, other string, value long")
        .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("other"), F.col("size").alias("other_size"))
    pairs = groups.join(others, "lang").where("source < other")
    nothing = lambda size: _share_of(F.lit(SMOOTHING), F.col(size))
    unused = F.col("terms") * _difference_of(nothing("size"), nothing("other_size"))
    total = pairs.join(priced, ["lang", "source", "other"], "left").withColumn("value", F.coalesce("value", F.lit(0)) + unused)
    return total.select("lang", F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(
        F.col("other").alias("source"), F.col("source").alias("item")))).alias("way"), "value").select(
        "lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")


def _own_terms(used: DataFrame, groups: DataFrame) -> DataFrame:
    smoothed = lambda uses, size: _share_of(F.col(uses) + SMOOTHING, F.col(size))
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        smoothed("uses", "size").alias("p"), smoothed("lang_uses", "lang_size").alias("q"))
    return shares.where("p > q").select("lang", "source", "part", "item", _difference_of(F.col("p"), F.col("q")).alias("value"))


# The same as one DuckDB query, to check results with.
SOURCE_DIVERGENCE_SQL = r"""
with texts as (
  select coalesce(lang, '') as lang, coalesce(source, '') as source, doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
  from documents
), words as (
  select lang, source, doc_id, unnest(terms) as term from texts
), kept as (
  select lang, term, count(*) as lang_uses from words group by all having count(distinct doc_id) >= 10
), languages as (
  select lang, count(*) as v, sum(lang_uses) as lang_n from kept group by all
), found as (
  select lang, source, term, count(*) as uses from words join kept using (lang, term) group by all
), parts as (
  select distinct lang, source from texts
), sizes as (
  select lang, source, any_value(v) as v, any_value(lang_n) as lang_n, coalesce(sum(uses), 0) as n
  from parts left join found using (lang, source) left join languages using (lang) group by all
), shares as (
  select lang, source, term, coalesce(uses, 0) as uses,
    1 + (1000000000::hugeint * (coalesce(uses, 0) + 2)) // (n + 2 * v) as p,
    1 + (1000000000::hugeint * (lang_uses + 2)) // (lang_n + 2 * v) as q
  from sizes join kept using (lang) left join found using (lang, source, term)
), pairs as (
  select lang, a.source, b.source as other, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p)) as value
  from shares a join shares b using (lang, term) where a.source <> b.source group by all
), items as (
  select a.lang, a.source, 'pair' as part, b.source as item, coalesce(value, 0) as value
  from parts a join parts b on a.lang = b.lang and a.source <> b.source
  left join pairs on pairs.lang = a.lang and pairs.source = a.source and pairs.other = b.source
  union all
  select lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) from shares where uses > 0 and p > q
)
select lang, source, part, item, value::bigint as value,
  (row_number() over (partition by lang, source, part order by value desc, item))::int as rank
from items qualify part = 'pair' or rank <= 10
"""
