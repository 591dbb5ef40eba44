"""Credentials left in documents, told apart by how widely they are owned.

Candidates are found by pattern. A value that many repositories or owners share
is a copied example; one that only its owner has, and that looks random, is
probably live. Everything runs as SQL expressions on whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.sinks.scratch import materialize

#: Kind, pattern, the group that holds the value, the value's least length.
#: The least length of runs is part of their pattern; an assignment that is too short still uses up its text.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
BASE_KINDS = tuple(kind for kind, *_ in KINDS)
LIVE = "live"
#: A value with more owners, or repositories, than this is a copied example.
MAX_OWNERS = 2
PLACEHOLDER = "(?i)example|sample|dummy|changeme|placeholder|your_|xxxx|0000000|1234567"
REDACTED = "[secret removed]"
#: Numbers folded, and characters of a text passed over, at once.
BLOCK = 512


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(numbers: Column, combine) -> Column:
    """What ``combine`` has made of the numbers up to each place, starting from 0.

    Arrays are copied when they grow, so states are gathered block by block:
    a text with very many hits takes little more time per hit than any other.
    """
    def add(state: Column, number: Column) -> Column:
        return _bound(combine(state["last"], number), lambda new: F.struct(
            new.alias("last"), F.concat(state["all"], F.array(new)).alias("all")))

    def add_block(state: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(state["last"].alias("last"), F.array().cast("array<int>").alias("all")), add)
        return _bound(own, lambda own: F.struct(own["last"].alias("last"), F.concat(state["all"], F.array(own["all"])).alias("all")))

    def fold(numbers: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.size(numbers), F.lit(BLOCK)), lambda first: F.slice(numbers, first + 1, BLOCK))
        return F.aggregate(blocks, F.struct(F.lit(0).alias("last"), F.array().cast("array<array<int>>").alias("all")), add_block)["all"]

    return F.flatten(_bound(numbers, fold))


def _matches(text: Column, at: int) -> Column:
    """Spans of one kind in ``text``: start, end and value_start in code points (ends exclusive)."""
    kind, pattern, group, least = KINDS[at]
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)  # the text between the hits, so lengths add up to positions

    def placed(pairs: Column) -> Column:
        ends = _running(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["hit"])), lambda end, length: end + length)
        return F.zip_with(pairs, ends, lambda p, end: _bound(
            F.regexp_extract(p["hit"], pattern, group) if group else p["hit"],
            lambda value: F.struct((end - F.length(p["hit"])).alias("start"), F.lit(at).alias("kind_no"), end.alias("end"),
                                   (end - F.length(value)).alias("value_start"), value.alias("value"))))

    none = F.array().cast("array<struct<start:int,kind_no:int,end:int,value_start:int,value:string>>")
    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    spans = F.filter(_bound(pairs, placed), lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _looks_random(value: Column) -> Column:
    """Half as many distinct characters as it is long, or five: random digits, the fewest characters in use, have those too."""
    distinct = F.size(F.array_distinct(F.split(value, "")))
    return (distinct * 2 >= F.least(F.length(value), F.lit(10))) & ~value.rlike(PLACEHOLDER)


def _key() -> Column:
    """Names a document by its id and text, so that rows repeating an id stay apart."""
    return F.xxhash64("doc_id", "text")


def find_secrets(docs: DataFrame, repository: str = "source", owner: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """One row per document: ``doc_id``, ``key`` and ``secrets``, an array ordered by start and kind.

    Each secret has start, kind_no (its place in ``KINDS``), end, value_start,
    owners, repositories and live. Texts without secrets, empty and NULL texts
    have an empty array. A row without a repository or owner counts for none;
    a value seen only in such rows has 0 owners and may be live. Repeated rows
    are returned each and don't add owners.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = materialize(docs.select(
        "doc_id", _key().alias("key"), F.col(repository).alias("repository"), F.col(owner).alias("owner"),
        F.concat(*[_matches(text, i) for i in range(len(KINDS))]).alias("spans")), "secret-spans")
    found = (scanned.where(F.size("spans") > 0).select("key", "repository", "owner", F.inline("spans"))
             .withColumn("value_hash", F.xxhash64("value")))
    # Counted by distinct pairs first, so a value in very many documents is summed up before it moves.
    owned = (found.select("value_hash", "repository", "owner").distinct().groupBy("value_hash")
             .agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")))
    live = (F.greatest("owners", "repositories") <= max_owners) & _looks_random(F.col("value"))
    judged = (found.drop("repository", "owner").distinct().join(owned, "value_hash")
              .groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
                  "start", "kind_no", "end", "value_start", "owners", "repositories", live.alias("live")))).alias("secrets")))
    nothing = F.array().cast(judged.schema["secrets"].dataType)
    return scanned.select("doc_id", "key").join(judged, "key", "left").select(
        "doc_id", "key", F.coalesce("secrets", nothing).alias("secrets"))


def redact(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """``docs`` with the values of live secrets replaced; other documents and columns are unchanged.

    ``n_chars``, where there is such a column, follows the new text.
    """
    live = secrets.select(F.col("key").alias("_key"), F.filter("secrets", lambda s: s["live"]).alias("_live"))
    # Written first, so that its size is known: while it is small, the texts are joined where they are.
    live = materialize(live.where(F.size("_live") > 0).dropDuplicates(["_key"]), "live-secrets")

    def cleaned(blocks: Column) -> Column:
        def stretch(start: Column, end: Column) -> Column:
            """Text from ``start`` to ``end``, found without counting characters from the text's begin."""
            first = F.floor(start / BLOCK).cast("int")
            around = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
            return F.substring(F.array_join(around, ""), start - first * BLOCK + 1, end - start)

        # A value that starts inside the one before it is gone already.
        gone = _running(F.transform("_live", lambda s: s["end"]), F.greatest)
        values = F.zip_with(F.col("_live"), F.concat(F.array(F.lit(0)), F.slice(gone, 1, F.size("_live") - 1)),
                            lambda s, before: F.struct(before.alias("before"), s["value_start"].alias("start")))
        kept = F.transform(values, lambda v: F.when(v["start"] >= v["before"], F.concat(stretch(v["before"], v["start"]), F.lit(REDACTED)))
                           .otherwise(""))
        return F.concat(F.array_join(kept, ""), stretch(F.array_max(F.transform("_live", lambda s: s["end"])), F.length("text")))

    text = _bound(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), cleaned)
    joined = docs.withColumn("_key", _key()).join(live, "_key", "left").withColumn(
        "text", F.when(F.col("_live").isNull(), F.col("text")).otherwise(text))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_live").isNull(), F.col("n_chars"))
                                   .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)


def _written(spans: Column) -> Column:
    """Spans as text, each once."""
    return F.array_distinct(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Per document the number of secrets of each kind, their spans as text, and a digest of the spans.

    ``spans`` also names, as kind ``live``, the values that look like credentials in use.
    """
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array(*map(F.lit, BASE_KINDS))
    base = F.transform("secrets", lambda s: F.struct(s["start"].alias("start"), s["kind_no"].alias("kind_no"),
                                                     F.element_at(names, s["kind_no"] + 1).alias("kind"), s["end"].alias("end")))
    live = F.transform(F.filter("secrets", lambda s: s["live"]), lambda s: F.struct(
        s["value_start"].alias("start"), F.lit(len(KINDS)).alias("kind_no"), F.lit(LIVE).alias("kind"), s["end"].alias("end")))
    count = [F.expr(f"cast(size(filter(secrets, s -> s.kind_no = {i})) as long)").alias(f"n_{kind}")
             for i, kind in enumerate(BASE_KINDS)]
    return found.select("doc_id", *count, F.sha2(F.array_join(_written(base), ","), 256).alias("base_sha256"),
                        F.array_join(_written(F.array_sort(F.concat(base, live))), ",").alias("spans"),
                        F.size(_written(live)).cast("long").alias("n_live"))
