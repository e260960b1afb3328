"""Token totals by source, language and tokenizer version, maintained from changes.

A batch of changes inserts, deletes or revises documents. Each becomes signed rows: minus the
count on record, plus the new count. The rows of a batch are written in one commit under the
batch's name; totals are their sums. Committing a batch again changes nothing, whether the first
attempt finished or was lost half-way.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysentry.session import scratch_path, stored

#: How byte-pair vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_KEYS = ["source", "lang", "tokenizer"]
_ROWS = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(texts: DataFrame, ranks_path: str) -> DataFrame:
    """``texts`` with ``tokens``: the tokens of column ``text`` under a .tiktoken rank file.

    The file must lie at the same path on every executor. Null texts have no tokens.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import base64

        import tiktoken

        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            yield batch.assign(tokens=[len(encoding.encode_ordinary(t)) if t else 0 for t in batch.pop("text")])

    kept = [f for f in texts.schema.fields if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return texts.select(*(f.name for f in kept), "text").mapInPandas(count, f"{schema}, tokens long")


class TokenLedger:
    """Signed token counts below ``path``: a folder per batch, holding its committed attempt."""

    def __init__(self, spark: SparkSession, path: str, ranks_path: str, tokenizer: str):
        self._spark, self._path, self._ranks, self._tokenizer = spark, path, ranks_path, tokenizer

    def _committed(self) -> dict[str, str]:
        """The folder that counts for each batch; attempts lost before their end are passed over."""
        jvm = self._spark.sparkContext._jvm
        done = jvm.org.apache.hadoop.fs.Path(f"{self._path}/*/*/_SUCCESS")
        found = done.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        attempts = sorted((f.getPath().getParent().toString() for f in found or []), reverse=True)
        return {attempt.split("/")[-2].removeprefix("batch="): attempt for attempt in attempts}

    def entries(self) -> DataFrame:
        """All signed rows of committed batches."""
        folders = [*self._committed().values()]
        return self._spark.read.schema(_ROWS).parquet(*folders) if folders else self._spark.createDataFrame([], _ROWS)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply (op, doc_id, source, lang, text) rows once; False if the batch was committed before.

        op is insert, revise or delete. Inserting a known document revises it, deleting an unknown
        one changes nothing. Of several rows for a document, a deletion gives way to the others,
        and of these the one with the most tokens counts. Null ids are one document.
        """
        if batch in self._committed():
            return False
        counted = count_tokens(changes.select("op", "doc_id", "source", "lang", "text"), self._ranks)
        last = F.max(F.struct((F.col("op") != "delete").alias("present"), "tokens", "source", "lang")).alias("last")
        changed = stored(counted.groupBy("doc_id").agg(last), "token-changes")
        added = changed.filter("last.present").select("doc_id", "last.source", "last.lang", F.lit(self._tokenizer).alias("tokenizer"), F.lit(1).cast("long").alias("documents"), "last.tokens")
        known = self.entries().filter(F.col("tokenizer") == self._tokenizer)
        known = known.join(changed, known["doc_id"].eqNullSafe(changed["doc_id"]), "left_semi")
        known = known.groupBy("doc_id", *_KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0")
        removed = known.withColumns({name: -F.col(name) for name in ("documents", "tokens")})
        added.unionByName(removed).write.parquet(f"{self._path}/batch={batch}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) of every combination with documents left."""
        return self.entries().groupBy(*_KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0")


def document_token_totals(documents: DataFrame, ranks_path: str, tokenizer: str) -> DataFrame:
    """Totals of a new ledger below the checkpoint folder after inserting all ``documents``."""
    ledger = TokenLedger(documents.sparkSession, scratch_path(documents.sparkSession, "token-ledger"), ranks_path, tokenizer)
    ledger.commit("first-load", documents.withColumn("op", F.lit("insert")))
    return ledger.totals()
