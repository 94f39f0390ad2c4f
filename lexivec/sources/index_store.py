"""The stored index: Parquet tables partitioned by build and shard, and records of what is complete.

Layout under an index folder::

    chunks/build=<b>/shard=<n>/        doc_id, chunk_id, text, vec
    postings/build=<b>/shard=<n>/      term, doc_id, chunk_id, tf, dl (sorted by term)
    term_stats/build=<b>/shard=<n>/    term, df, n_chunks, total_len
    shard_stats/build=<b>/shard=<n>/   n_chunks, total_len
    graphs/build=<b>/shard=<n>/        links between chunks with similar vectors, where wanted
    sketches/build=<b>/shard=<n>/      mergeable vocabulary sketches, where wanted
    records/<number>/                  the whole index: parameters, expected shards, and each finished shard's build

Every write makes a new build and touches no stored file.  It counts only
once a record names it, and records are written last.  The record with the
highest number is the index: readers open exactly the shards and builds that
it lists, so a stopped write leaves the earlier index as it was.  An index is
complete when its record lists every expected shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import search as S
from ..operators.neighbor_graph import GRAPH_SCHEMA, build_graphs
from ..operators.vocabulary import SKETCH_SCHEMA, vocabulary_sketches
from .chunk_records import CHUNK_COLUMNS

SCHEMAS = {
    "chunks": "doc_id string, chunk_id int, text string, vec array<float>",
    "postings": "term string, doc_id string, chunk_id int, tf bigint, dl bigint",
    "term_stats": "term string, df bigint, n_chunks bigint, total_len bigint",
    "shard_stats": "n_chunks bigint, total_len bigint",
    "graphs": GRAPH_SCHEMA,
    "sketches": SKETCH_SCHEMA,
}
RECORD_SCHEMA = (
    "params string, state string, expected array<int>, "
    "shards array<struct<shard: int, build: string, path: string, n_chunks: bigint, n_docs: bigint>>"
)
POSTING_SPLITS = 16  # tasks that share the postings of one shard


def canonical_params(params: Mapping[str, object]) -> str:
    """A stable string for build parameters: sorted ``key=value`` pairs joined by ``;``."""
    return ";".join(f"{k}={params[k]}" for k in sorted(params))


def open_builds(spark: SparkSession, path: str, table: str, builds: Mapping[int, str], **options: str) -> DataFrame:
    """The rows of the given shards, each from its build, with ``shard`` first; recorded or not."""
    if not builds:
        return spark.createDataFrame([], f"shard int, {SCHEMAS[table]}")
    by_build: dict[str, list[int]] = {}
    for shard, build in builds.items():
        by_build.setdefault(build, []).append(shard)
    rows = spark.read.options(**options).schema(f"{SCHEMAS[table]}, build string, shard int").parquet(f"{path}/{table}")
    wanted = [(F.col("build") == build) & F.col("shard").isin(shards) for build, shards in by_build.items()]
    return rows.where(reduce(Column.__or__, wanted)).drop("build").select("shard", *rows.drop("build", "shard").columns)


def write_tables(chunks: DataFrame, path: str) -> dict[int, str]:
    """Store chunks and their search tables as a new build; returns the build of each shard written.

    The chunks are read once; the search tables come from the stored rows.
    The postings of a shard are written by several tasks.
    """
    spark, build = chunks.sparkSession, f"b{uuid4().hex[:12]}"

    def write(table: str, rows: DataFrame) -> None:
        rows.write.partitionBy("shard").parquet(f"{path}/{table}/build={build}")

    write("chunks", chunks.select(*CHUNK_COLUMNS))
    layout = spark.read.schema("build string, shard int").parquet(f"{path}/chunks")
    shards = sorted(row.shard for row in layout.where(F.col("build") == build).select("shard").distinct().collect())
    builds = dict.fromkeys(shards, build)
    postings = S.build_postings(open_builds(spark, path, "chunks", builds))
    split = F.pmod(F.xxhash64("term"), F.lit(POSTING_SPLITS))
    write("postings", postings.repartition("shard", split).sortWithinPartitions("shard", "term"))
    postings = open_builds(spark, path, "postings", builds)
    write("shard_stats", S.shard_stats_of_postings(postings))
    write("term_stats", S.term_stats(postings, open_builds(spark, path, "shard_stats", builds)))
    return builds


def last_version(spark: SparkSession, path: str) -> int:
    """The highest number of a finished version in ``<path>/<number>``, or 0."""
    folder, fs = _hadoop_path(spark, path)
    if not fs.exists(folder):
        return 0
    numbers = [entry.getPath().getName() for entry in fs.listStatus(folder)]
    return max([int(n) for n in numbers if exists(spark, f"{path}/{n}/_SUCCESS")], default=0)


def current_record(spark: SparkSession, path: str):
    """The newest record as a row of ``RECORD_SCHEMA``, or None."""
    return read_record(spark, path, last_version(spark, f"{path}/records"))


def read_record(spark: SparkSession, path: str, number: int):
    """The record with this number, or None for 0."""
    return spark.read.schema(RECORD_SCHEMA).json(f"{path}/records/{number}").first() if number else None


def write_record(spark: SparkSession, path: str, params: Mapping[str, object], builds: Mapping[int, str],
                 expected: list[int], state: str | None = None) -> DataFrame:
    """Make ``builds`` (shard to build) the index; it is complete if that covers all ``expected`` shards.

    ``state`` may name a folder of further tables that describe this index.
    """
    counted = open_builds(spark, path, "chunks", builds).groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_chunks"), F.countDistinct("doc_id").alias("n_docs")
    ).collect()
    shards = [(r.shard, builds[r.shard], f"{path}/chunks/build={builds[r.shard]}/shard={r.shard}", r.n_chunks, r.n_docs)
              for r in sorted(counted)]
    record = spark.createDataFrame([(canonical_params(params), state, sorted(expected), shards)], RECORD_SCHEMA)
    record.coalesce(1).write.json(f"{path}/records/{last_version(spark, f'{path}/records') + 1}")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame | None:
    """One row per finished shard (``shard, path, n_chunks, n_docs, status, params``), or None without a record."""
    number = last_version(spark, f"{path}/records")
    if not number:
        return None
    record = spark.read.schema(RECORD_SCHEMA).json(f"{path}/records/{number}")
    return record.select("params", F.inline("shards")).select(
        "shard", "path", "n_chunks", "n_docs", F.lit("complete").alias("status"), "params"
    )


def write_index(chunks: DataFrame, path: str, params: Mapping[str, object]) -> DataFrame:
    """Replace the whole index with ``chunks`` and its search tables; the record comes last."""
    builds = write_tables(chunks, path)
    return write_record(chunks.sparkSession, path, params, builds, list(builds))


def _write_missing(spark: SparkSession, path: str, table: str, derive: Callable[[DataFrame], DataFrame]) -> None:
    """Store what ``derive`` makes of their chunks for all builds of finished shards that lack ``table``."""
    by_build: dict[str, list[int]] = {}
    for shard, build in recorded_builds(current_record(spark, path)).items():
        if not exists(spark, f"{path}/{table}/build={build}/_SUCCESS"):
            by_build.setdefault(build, []).append(shard)
    for build, shards in by_build.items():
        chunks = open_builds(spark, path, "chunks", dict.fromkeys(shards, build))
        derive(chunks).write.mode("overwrite").partitionBy("shard").parquet(f"{path}/{table}/build={build}")


def write_graphs(spark: SparkSession, path: str) -> None:
    """Store a vector index with each finished shard that has none yet."""
    _write_missing(spark, path, "graphs", build_graphs)


def write_sketches(spark: SparkSession, path: str) -> None:
    """Store vocabulary sketches with each finished shard that has none yet."""
    _write_missing(spark, path, "sketches", vocabulary_sketches)


def recorded_builds(record) -> dict[int, str]:
    """The build of each finished shard of a record; none without a record."""
    return {shard.shard: shard.build for shard in record.shards} if record else {}


def open_table(spark: SparkSession, path: str, table: str, shards: Iterable[int] | None = None, **options: str) -> DataFrame:
    """One table of the index (``chunks``, ``postings``, ``term_stats`` or ``shard_stats``).

    It holds all finished shards, or those of ``shards`` that are finished;
    files of other shards are not read.
    """
    record = current_record(spark, path)
    if record is None:
        raise FileNotFoundError(f"no finished index under {path}")
    chosen = None if shards is None else set(shards)
    builds = {shard: build for shard, build in recorded_builds(record).items() if chosen is None or shard in chosen}
    return open_builds(spark, path, table, builds, **options)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for what the calling object has written itself."""
    folder, fs = _hadoop_path(spark, path)
    fs.delete(folder, True)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data file paths under ``path`` (a listing of names only; no data is read)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        s = it.next().getPath()
        name = s.getName()
        if not name.startswith(("_", ".")):
            out.append(s.toString())
    return out


def read_chunks(spark: SparkSession, path: str, skip_unreadable: bool = False) -> tuple[DataFrame, list[str]]:
    """Open all finished shards as one chunk table; returns (chunks, skipped files).

    Unreadable files fail the read unless ``skip_unreadable``; then the
    rows of readable files are returned and the skipped files listed.
    A folder without a finished index is an error.
    """
    if not skip_unreadable:
        return open_table(spark, path, "chunks").select(*CHUNK_COLUMNS), []
    chunks = open_table(spark, path, "chunks", ignoreCorruptFiles="true").withColumn("_file", F.col("_metadata.file_path"))
    # A file damaged in its middle gives its first rows without an error.  Counting without any
    # column reads only the files' footers, which tell how many rows there should be.
    stated = chunks.groupBy("_file").agg(F.count("*").alias("_stated"))
    read = chunks.groupBy("_file").agg(F.count("*").alias("_read"), F.max(F.xxhash64(*CHUNK_COLUMNS)).alias("_every_column"))
    whole = (F.col("_stated") == F.col("_read")) & F.col("_every_column").isNotNull()
    seen = stated.join(read, "_file", "left").select("_file", F.coalesce(whole, F.lit(False)).alias("_whole")).collect()
    damaged = [row["_file"] for row in seen if not row["_whole"]]
    place = lambda file: tuple(file.split("/")[-3:])  # build, shard and name: the folders before them may be escaped
    good = {place(row["_file"]) for row in seen if row["_whole"]}
    folders = [shard.path for shard in current_record(spark, path).shards]
    skipped = [f for folder in folders for f in data_files(spark, folder) if place(f) not in good]
    return chunks.where(~F.col("_file").isin(damaged)).select(*CHUNK_COLUMNS), skipped


def replace_shard(spark: SparkSession, path: str, shard: int, rows: DataFrame, params: Mapping[str, object]) -> DataFrame:
    """Rebuild one shard from ``rows``; other shards' files are untouched.

    The new shard is a build of its own and takes effect with the record
    that names it, so a failure at any point leaves the old shard in use.
    """
    record = current_record(spark, path)
    new = write_tables(rows.select(*CHUNK_COLUMNS).where(F.col("shard") == shard), path)
    others = {k: build for k, build in recorded_builds(record).items() if k != shard}
    write_record(spark, path, params, {**others, **new}, [s for s in record.expected if s != shard or new])
    return read_chunks(spark, path)[0]


def completed_shards(spark: SparkSession, path: str, params: Mapping[str, object]) -> set[int]:
    """Shards that the index holds, if it was built with these parameters."""
    record = current_record(spark, path)
    return set(recorded_builds(record)) if record and record.params == canonical_params(params) else set()


def can_reuse(spark: SparkSession, path: str, params: Mapping[str, object]) -> bool:
    """True when the index was built with these parameters and holds every expected shard."""
    record = current_record(spark, path)
    return bool(record) and record.params == canonical_params(params) and set(record.expected) <= set(recorded_builds(record))


def reuse_or_build(spark: SparkSession, path: str, chunks: DataFrame, params: Mapping[str, object]) -> str:
    """Reuse a complete index with equal parameters; otherwise rebuild it whole. Returns the action."""
    if can_reuse(spark, path, params):
        return "reuse"
    write_index(chunks, path, params)
    return "build"


def resume_build(spark: SparkSession, path: str, chunks: DataFrame, params: Mapping[str, object]) -> list[int]:
    """Finish a stopped build: keep finished shards, write the others whole; the record comes last.

    Shards built with other parameters are not kept.  Returns the shards
    written (empty when everything was complete).
    """
    if can_reuse(spark, path, params):
        return []
    done = completed_shards(spark, path, params)
    kept = {shard: build for shard, build in recorded_builds(current_record(spark, path)).items() if shard in done}
    new = write_tables(chunks.where(~F.col("shard").isin(list(done))) if done else chunks, path)
    write_record(spark, path, params, {**kept, **new}, [*kept, *new])
    return sorted(new)
