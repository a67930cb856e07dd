"""Finding credentials in texts, including those whose parts only mean something together.

Three kinds of secrets are reported wherever they stand: assigned values
(``password = ...``), access key ids and long hexadecimal strings. Three weaker
kinds are mostly harmless alone: logins, long mixed tokens and web endpoints.
They are reported only where complementary parts co-occur: a login or a token
near its counterpart, an endpoint near a secret. Near means within the scope, a
number of characters.

All of it is column expressions and joins. Splitting a text at a pattern gives
the lengths between its matches, and their running sums are the positions, so
only numbers are shuffled, never texts. Parts are joined by document and
stretch of text, which bounds how many can meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.llm.spans import merged_spans
from tickfold.operators.joins import join_by_size, materialize

# Two parts belong together when at most so many characters lie between them.
SCOPE = 200

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Kind, role, pattern and shortest value; the order of kinds breaks ties between equal starts.
KINDS = (
    ("assign", "secret", ASSIGNED, 6),
    ("access", "identity", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", "secret", r"([0-9a-f]{24,})", 24),
    ("login", "identity", r"""(?i:user|username|login|account|client_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@+-]+)""", 3),
    ("key", "secret", r"((?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}(?![A-Za-z0-9+/_-]))", 32),
    ("endpoint", "endpoint", r"""([a-z][a-z0-9+]{1,15}://[^\s"'<>]+)""", 8),
)
STRONG = ("assign", "access", "hex")


def _matches_of(text: Column, kind: int) -> Column:
    """One entry per match of a kind: how far it lies behind the match before, and its length."""
    _, _, pattern, shortest = KINDS[kind]
    sizes = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda m: F.struct(
            F.length(m).alias("length"), (F.length(F.regexp_extract(m, pattern, 1)) >= shortest).alias("counts")
        ),
    )
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    pairs = F.zip_with(
        F.slice(gaps, 1, F.size(gaps) - 1),
        sizes,
        lambda gap, m: F.struct(
            F.lit(kind).alias("kind"), gap.alias("gap"), m["length"].alias("length"), m["counts"].alias("counts")
        ),
    )
    # Most texts have no match: they are searched once and build nothing.
    none = F.array().cast("array<struct<kind:int,gap:int,length:int,counts:boolean>>")
    return F.when(text.rlike(pattern), pairs).otherwise(none)


def _key() -> list[Column]:
    """What tells texts apart: two hashes of id and text, so that repeated rows share their spans."""
    return [F.xxhash64("doc_id", "text").alias("key_a"), F.xxhash64("text", "doc_id", F.lit(7)).alias("key_b")]


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(key_a, key_b, kind, start, end) of every reported span, written to the checkpoint folder.

    Positions count characters (code points) from 0, ``end`` exclusive; spans
    of different kinds may overlap. ``kind`` is a position in :data:`KINDS`.
    Null and empty texts have none.
    """
    key = ["key_a", "key_b"]
    matches = F.flatten(F.array(*(_matches_of(F.col("text"), kind) for kind in range(len(KINDS)))))
    found = documents.where("text is not null").select(*_key(), F.posexplode(matches).alias("at", "match"))
    found = found.select(*key, "at", "match.*").distinct()
    running = Window.partitionBy(*key, "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.col("length")).over(running)
    parts = found.withColumn("end", end).where("counts").select(*key, "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    parts = materialize(parts, "credential-parts")

    roles = F.element_at(F.array(*(F.lit(role) for _, role, _, _ in KINDS)), F.col("kind") + 1)
    strong = F.col("kind") < len(STRONG)
    placed = parts.withColumn("role", roles)
    # A part stands in each stretch that its scope touches. What lies near a weak part is near its
    # start or its end, so the stretches of these two find all near parts, however long it is.
    ends = F.array_distinct(F.array(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)))
    weak = placed.where(~strong).withColumn("stretch", F.explode(ends))
    near = placed.select(
        *key,
        F.col("role").alias("other"),
        F.col("start").alias("from"),
        F.col("end").alias("to"),
        F.explode(
            F.sequence(F.floor((F.col("start") - scope) / scope) - 1, F.floor((F.col("end") + scope) / scope))
        ).alias("stretch"),
    )
    complementary = (
        ((F.col("role") == "secret") & (F.col("other") == "identity"))
        | ((F.col("role") == "identity") & (F.col("other") == "secret"))
        | ((F.col("role") == "endpoint") & (F.col("other") == "secret"))
    )
    close = (F.col("start") - F.col("to") <= scope) & (F.col("from") - F.col("end") <= scope)
    apart = (F.col("start") >= F.col("to")) | (F.col("from") >= F.col("end"))
    weak, near = weak.alias("w"), near.alias("n")
    same = [F.col(f"w.{c}") == F.col(f"n.{c}") for c in (*key, "stretch")]
    linked = weak.join(near, [*same, complementary, close, apart], "left_semi")
    return parts.where(strong).unionByName(linked.select(*parts.columns).distinct())


def _text_of(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*(F.lit(name) for name, _, _, _ in KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def without_secrets(documents: DataFrame, scope: int = SCOPE, mask: str = "<secret>") -> DataFrame:
    """``documents`` with every reported span replaced by ``mask``; spans that overlap become one.

    No row is dropped, and texts without secrets stay as they are.
    """
    key = ["key_a", "key_b"]
    spans = merged_spans(find_secrets(documents, scope), key)
    rows = documents.select(F.struct("*").alias("row"), *_key())
    joined = join_by_size(rows, spans, key, how="left")
    text = F.col("row.text")
    zero = F.array(F.lit(0).cast("long"))
    starts = F.concat(zero, F.transform("spans", lambda s: s["end"]))
    stops = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.length(text).cast("long")))
    kept = F.zip_with(starts, stops, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")))
    row = F.when(F.col("spans").isNull(), F.col("row")).otherwise(F.col("row").withField("text", F.array_join(kept, mask)))
    return joined.select(row.alias("row")).select("row.*")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many secrets of each plain kind its text holds, and where all reported spans lie."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    key = ["key_a", "key_b"]
    count = [F.count_if(F.col("kind") == k).alias(f"n_{name}") for k, name in enumerate(STRONG)]
    spans = F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")
    found = find_secrets(documents).groupBy(*key).agg(*count, spans)
    rows = join_by_size(documents.select("doc_id", *_key()), found, key, how="left")
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    rows = rows.withColumn("spans", F.coalesce("spans", none))
    base = F.filter("spans", lambda s: s["kind"] < len(STRONG))
    return rows.select(
        "doc_id",
        *(F.coalesce(f"n_{name}", F.lit(0)).cast("long").alias(f"n_{name}") for name in STRONG),
        F.sha2(_text_of(base), 256).alias("base_sha256"),
        _text_of(F.col("spans")).alias("spans"),
    )
