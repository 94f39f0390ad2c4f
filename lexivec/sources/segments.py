"""An index that changes in small steps: new papers come as segments, removed ones as marks.

Layout under the index folder::

    chunks/segment=<s>/shard=<n>/      doc_id, chunk_id, text, vec
    postings/segment=<s>/shard=<n>/    term, doc_id, chunk_id, tf, dl (sorted by term)
    removed/<number>/                  doc_id: gone from all segments written before step <number>
    steps/<number>/                    the index after each step: its segments and removals

Adding or removing papers writes no other paper's rows.  A step counts once
its record is written, which happens last; the highest one is the index.
``merge`` writes small segments, and those with removed papers, as one.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import search as S
from .chunk_records import CHUNK_COLUMNS
from .index_store import POSTING_SPLITS, SCHEMAS, delete_folder, last_version

STEP_SCHEMA = "segments array<struct<name: string, step: int, n_chunks: bigint>>, removals array<int>"
SMALL_SEGMENT = 1_000_000  # chunks; smaller segments are merged


class SegmentedIndex:
    """The index under ``path``, which may be empty; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.step = last_version(spark, f"{path}/steps")
        record = spark.read.schema(STEP_SCHEMA).json(f"{path}/steps/{self.step}").first() if self.step else None
        self.segments = {s.name: (s.step, s.n_chunks) for s in record.segments} if record else {}
        self.removals = list(record.removals) if record else []
        self._written: set[str] = set()  # segments that this object has made, and may delete again

    def table(self, name: str, segments: list[str] | None = None) -> DataFrame:
        """``chunks`` or ``postings`` without removed papers, of all segments or the given ones."""
        chosen = list(self.segments) if segments is None else segments
        if not chosen:
            return self.spark.createDataFrame([], f"shard int, {SCHEMAS[name]}")
        rows = self.spark.read.schema(f"{SCHEMAS[name]}, segment string, shard int").parquet(f"{self.path}/{name}")
        rows = rows.where(F.col("segment").isin(chosen))
        if self.removals:
            gone = self.spark.read.schema("doc_id string, before int").parquet(*[f"{self.path}/removed/{n}" for n in self.removals])
            steps = F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(step).alias("step")) for s, (step, _) in self.segments.items()])
            # Marks name the segments that they concern, so the join needs equal keys only.
            marks = gone.select("doc_id", "before", F.inline(steps)).where("step < before").select("doc_id", "segment").distinct()
            rows = rows.join(marks, ["doc_id", "segment"], "left_anti")
        return rows.select("shard", *[column.split()[0] for column in SCHEMAS[name].split(", ")])

    def search_index(self) -> S.SearchIndex:
        """The keyword index of the papers present, with statistics that leave out removed ones."""
        postings = self.table("postings")
        return S.SearchIndex(postings=postings, shard_stats=S.shard_stats_of_postings(postings))

    def count_chunks(self) -> int:
        """The number of chunks of the papers present."""
        if not self.removals:
            return sum(n for _, n in self.segments.values())
        return self.table("chunks").count()

    def _write_segment(self, chunks: DataFrame) -> tuple[str, int]:
        """Store chunks and their postings under a new name; returns it with their number."""
        name = f"s{uuid4().hex[:12]}"
        self._written.add(name)
        chunks.select(*CHUNK_COLUMNS).write.partitionBy("shard").parquet(f"{self.path}/chunks/segment={name}")
        schema = f"{SCHEMAS['chunks']}, shard int"
        stored = self.spark.read.schema(schema).parquet(f"{self.path}/chunks/segment={name}")
        split = F.pmod(F.xxhash64("term"), F.lit(POSTING_SPLITS))
        postings = S.build_postings(stored).repartition("shard", split).sortWithinPartitions("shard", "term")
        postings.write.partitionBy("shard").parquet(f"{self.path}/postings/segment={name}")
        return name, stored.count()

    def _record(self, segments: dict[str, tuple[int, int]], removals: list[int]) -> None:
        rows = [([(name, step, n) for name, (step, n) in segments.items()], removals)]
        self.spark.createDataFrame(rows, STEP_SCHEMA).coalesce(1).write.json(f"{self.path}/steps/{self.step + 1}")
        self.step, self.segments, self.removals = self.step + 1, segments, removals

    def add(self, chunks: DataFrame) -> None:
        """Add the chunks of papers that the index does not hold; the chunks are read once."""
        name, n_chunks = self._write_segment(chunks)
        self._record({**self.segments, name: (self.step + 1, n_chunks)}, self.removals)

    def remove(self, papers: DataFrame) -> None:
        """Remove the papers named by ``doc_id``; they may be added again later."""
        number = self.step + 1
        marks = papers.select("doc_id", F.lit(number).alias("before"))
        marks.write.mode("overwrite").parquet(f"{self.path}/removed/{number}")
        self._record(self.segments, [*self.removals, number])

    def merge(self, small: int = SMALL_SEGMENT) -> None:
        """Write small segments, and all that hold rows of removed papers, as one new segment.

        Segments that this object has written and the index no longer uses
        are deleted; readers that opened an earlier step must open the index
        again.  Unused segments of earlier runs are listed by ``unused``.
        """
        merged = {name for name, (_, n) in self.segments.items() if n < small}
        if self.removals:
            schema = f"{SCHEMAS['chunks']}, segment string, shard int"
            stored = self.spark.read.schema(schema).parquet(f"{self.path}/chunks").groupBy("segment").count()
            live = {name: self.table("chunks", [name]).count() for name in set(self.segments) - merged}
            merged |= {r.segment for r in stored.collect() if r.segment in live and live[r.segment] < r["count"]}
        if len(merged) < 2 and not self.removals:
            return
        kept = {name: entry for name, entry in self.segments.items() if name not in merged}
        if merged:
            name, n_chunks = self._write_segment(self.table("chunks", sorted(merged)))
            kept[name] = (self.step + 1, n_chunks)
        self._record(kept, [])
        for name in sorted(self._written - set(self.segments)):
            for table in ("chunks", "postings"):
                delete_folder(self.spark, f"{self.path}/{table}/segment={name}")
            self._written.discard(name)

    def unused(self) -> list[str]:
        """Stored segments that the index does not use: leftovers of stopped writes or of earlier runs."""
        layout = self.spark.read.schema("segment string").parquet(f"{self.path}/chunks").distinct()
        return sorted(row.segment for row in layout.collect() if row.segment not in self.segments)
