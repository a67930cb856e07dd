"""Token totals by source, language and tokenizer version, kept up to date by changes.

A corpus changes a little at a time, and recounting it costs a tokenizer pass
over everything. Here each change is a signed count: a new document adds its
tokens, a deleted one takes them away, and a revised one does both. Sums of
signed counts are totals, so a batch of changes is summed by group first and
only those few sums are stored.

The ledger is one append-only Parquet folder. A batch has a name, and only its
first complete commit counts, so a batch that is sent again, or twice at once,
changes nothing.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.llm.words import slices
from tickfold.session import scratch_path

# The split pattern that belongs to the byte-level rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

GROUP = ["source", "lang", "tokenizer"]


def count_tokens(documents: DataFrame, ranks: str, version: str | None = None) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) of every row; null and empty texts have no tokens.

    ``ranks`` is a byte-pair rank file that the driver can read; its content
    travels to the workers. ``version`` names it in the totals (by default the
    file's name).
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        pieces = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=pieces, special_tokens={})
        for piece in slices(batches):
            sizes = [len(encoding.encode_ordinary(text)) if text else 0 for text in piece.column("text").to_pylist()]
            columns = [piece.column(name) for name in ("doc_id", "source", "lang")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int64())], names=["doc_id", "source", "lang", "tokens"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    rows = rows.mapInArrow(count, "doc_id long, source string, lang string, tokens long")
    return rows.select("doc_id", "source", "lang", F.lit(version or Path(ranks).name).alias("tokenizer"), "tokens")


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed counts that lead from one state of counted documents to another.

    Either may be missing: without ``before`` all documents are new, without
    ``after`` all are deleted. Rows that both states hold cancel out in the sums.
    """
    parts = [
        state.select(*GROUP, (F.col("tokens") * sign).alias("tokens"), F.lit(sign).cast("long").alias("documents"))
        for state, sign in ((before, -1), (after, 1))
        if state is not None
    ]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def commit(changed: DataFrame, ledger: str, batch: str) -> None:
    """Add one batch of signed counts to the ledger; a batch that is there already changes nothing.

    A batch without changes, or whose changes cancel out, leaves a row of zeros, so its name is taken too.
    """
    nothing = [F.lit(None).cast("string").alias(name) for name in GROUP]
    mark = changed.sparkSession.range(1).select(*nothing, F.lit(0).cast("long").alias("tokens"), F.lit(0).cast("long").alias("documents"))
    rows = changed.select(*GROUP, "tokens", "documents").unionByName(mark)
    sums = rows.groupBy(*GROUP).agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
    stamped = sums.select(F.lit(batch).alias("batch"), F.current_timestamp().alias("at"), F.lit(uuid.uuid4().hex).alias("attempt"), "*")
    stamped.write.mode("append").parquet(ledger)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) after all committed batches; null is a group of its own."""
    rows = spark.read.parquet(ledger)
    first = F.min(F.struct("at", "attempt")).over(Window.partitionBy("batch"))
    rows = rows.withColumn("first", first).where("first.attempt = attempt")
    sums = rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("tokens <> 0 or documents <> 0")


def document_token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token totals of all documents by source, language and tokenizer, through a new ledger.

    The rank file is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ledger = scratch_path(spark, "token-ledger")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
    commit(changes(None, counted), ledger, "all-documents")
    return totals(spark, ledger)
