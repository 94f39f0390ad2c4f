"""Indexing jobs: manifests and papers to a stored, sharded index; storing and reopening it."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import shard_of
from ..functions.time import month_of
from ..operators import rag
from ..operators import search as S
from ..operators import vocabulary as V
from ..operators.chunking import chunk_words
from ..operators.inference import embed_texts
from ..functions.text import split_words
from ..session import materialize, qualified_path, read_table, work_dir
from ..sources import index_store as store
from ..sources import reports as REP
from ..sources.chunk_records import CHUNK_COLUMNS, DEFAULT_DIM
from ..sources.json_lines import read_json_lines, write_json_lines
from ..sources.manifest import manifest_check as _manifest_check
from ..sources.manifest import manifest_scan as _manifest_scan
from ..sources.manifest import read_manifest_files
from ..sources.papers import extract_text as _extract_text
from ..sources.papers import read_papers
from ..sources.segments import SegmentedIndex
from . import inputs
from .answers import default_chat
from .reports import shard_statistics
from .retrieval import default_embedder

DEFAULT_QUESTION = "What does the paper on when changes induce fixes say about fix-inducing changes?"

# Probe words configured for the shard reports: five word pairs and four analogy triplets (a : b :: c : ?).
DEFAULT_PAIRS = [("function", "variable"), ("type", "variable"), ("addition", "deletion"),
                 ("program", "software"), ("AST", "structure")]
DEFAULT_TRIPLETS = [("function", "variable", "type"), ("addition", "deletion", "change"),
                    ("program", "software", "repository"), ("AST", "structure", "diff")]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "manifest_lines").select("line_id", "list_name", "line")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "paper_files").select("path", "modification_time", "length", "content")


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listed paths with their ids, first line and number of listings."""
    return _manifest_scan(_lines(spark, folder))


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest lines that cannot be indexed, with the reason; stored as a quarantine table."""
    problems = _manifest_check(_lines(spark, folder), _files(spark, folder).select("path", "length"))
    return materialize(problems, work_dir(spark, "manifest-quarantine"))


def extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """Page text of every uploaded file; unreadable files are stored apart with their error."""
    texts = materialize(_extract_text(_files(spark, folder)), work_dir(spark, "paper-text"))
    texts.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(work_dir(spark, "paper-quarantine"))
    return texts


def default_probes(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    pairs = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(DEFAULT_PAIRS)], "pair_id bigint, word1 string, word2 string"
    )
    triplets = spark.createDataFrame(
        [(i, a, b, c) for i, (a, b, c) in enumerate(DEFAULT_TRIPLETS)], "triplet_id bigint, a string, b string, c string"
    )
    return pairs, triplets


def build_params(size: int, overlap: int, num_shards: int, model, dim: int, source: str = "") -> dict:
    params = {"size": size, "overlap": overlap, "num_shards": num_shards, "model": model.name, "dim": dim}
    return {**params, "source": source} if source else params


def texts_path(out: str, source: str = "") -> str:
    """Where an index build stores the texts of its files."""
    return f"{out}/_work/texts{'-' if source else ''}{source}"


def single_spaced(texts: DataFrame) -> DataFrame:
    """Extracted texts as their words joined by single spaces, with ``n_words`` counting the same words."""
    words = F.filter(split_words("text"), lambda w: w != "")
    return texts.withColumns({"n_words": F.when(F.col("error").isNull(), F.size(words).cast("bigint")),
                              "text": F.array_join(words, " ")})


def index_from_files(
    lines: DataFrame, files: DataFrame, out: str, model=None, size: int = 1800, overlap: int = 250,
    num_shards: int = 4, pairs: DataFrame | None = None, triplets: DataFrame | None = None, source: str = "",
) -> DataFrame:
    """The whole indexing job; returns the stored chunk table.

    ``source`` identifies the input files; the record keeps it with the other
    parameters, and texts are then cut from their words joined by single spaces.

    Listed files (non-blank lines, trimmed, ``file:``-prefixed; each path
    read once) are extracted, chunked and embedded; each chunk gets its
    shard from the Java hash of its doc_id.  Files sharing a doc_id,
    unreadable files and listed paths with no upload go to rejects.  The
    job writes the chunk table partitioned by shard, postings and term /
    shard statistics, the four per-shard CSV reports, the rejects, and the
    completion manifest with the parameters last.
    """
    spark = lines.sparkSession
    model = model or default_embedder()
    dim = getattr(model, "dim", None) or DEFAULT_DIM
    listed = _manifest_scan(lines).select("path", "doc_id")
    present = files.join(listed.select("path"), "path", "left_semi")
    extracted = _extract_text(present)
    if source:
        extracted = single_spaced(extracted)
    texts = materialize(extracted, texts_path(out, source))
    existing = listed.join(files.select("path"), "path", "left_semi")
    shared = existing.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("doc_id")
    good = texts.where(F.col("error").isNull()).join(shared, "doc_id", "left_anti")

    rejects = (
        texts.where(F.col("error").isNotNull()).select("path", "doc_id", F.lit("unreadable").alias("reason"), "error")
        .unionByName(texts.where(F.col("error").isNull()).join(shared, "doc_id", "left_semi")
                     .select("path", "doc_id", F.lit("duplicate_id").alias("reason"), F.lit(None).cast("string").alias("error")))
        .unionByName(listed.join(files.select("path"), "path", "left_anti")
                     .select("path", "doc_id", F.lit("missing").alias("reason"), F.lit(None).cast("string").alias("error")))
    )
    rejects.write.mode("overwrite").parquet(f"{out}/rejects/files")
    _manifest_check(lines, files.select("path", "length")).write.mode("overwrite").parquet(f"{out}/rejects/lines")

    if source:
        good = good.where("n_words > 0")
    chunked = chunk_words(good.select("doc_id", "text"), size, overlap)
    embedded = embed_texts(chunked, model).withColumn("shard", shard_of("doc_id", num_shards))
    chunks = materialize(embedded.select(*CHUNK_COLUMNS), f"{out}/_work/embedded")

    builds = store.write_tables(chunks, out)
    configured = pairs is None or triplets is None
    if configured:
        pairs, triplets = default_probes(spark)
    stats = shard_statistics(chunks, pairs, triplets, dim, few_triplets=configured)
    lines_table = materialize(REP.shard_report_lines(chunks.select("shard"), *stats), f"{out}/report_lines")
    REP.write_report_files(lines_table, f"{out}/reports")
    store.write_record(spark, out, build_params(size, overlap, num_shards, model, dim, source), builds, list(builds))
    return store.read_chunks(spark, out)[0]


def build_index(spark: SparkSession, folder: str, model=None) -> DataFrame:
    """Index the listed papers of a folder into a new stored index (1800/250 words, 4 shards)."""
    return index_from_files(_lines(spark, folder), _files(spark, folder), work_dir(spark, "index"), model)


def files_below(files: DataFrame, root: str) -> DataFrame:
    """Files read from ``root``, with their paths as if it were the root of the file system."""
    prefix = qualified_path(files.sparkSession, root)
    return files.withColumn("path", F.concat(F.lit("file:"), F.substr("path", F.lit(len(prefix) + 1))))


def fingerprint(lines: DataFrame, files: DataFrame) -> str:
    """A short string that changes when a manifest line or a file's path, length or time changes."""
    rows = lines.select(F.xxhash64("list_name", "line").alias("_h")).unionByName(
        files.select(F.xxhash64("path", "length", "modification_time").alias("_h"))
    )
    n, total = rows.agg(F.count(F.lit(1)), F.sum(F.col("_h").cast("decimal(20,0)"))).first()
    return f"{n}x{total or 0}".replace("-", "m")


def paper_status(lines: DataFrame, files: DataFrame, texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """``path, doc_id, status, n_words, n_chunks`` of every listed path.

    ``status`` is the first that applies: ``missing``, ``duplicate_id``
    (another existing listed path has the id), ``unreadable`` or ``indexed``.
    """
    listed = _manifest_scan(lines).select("path", "doc_id")
    found = listed.join(files.select("path", F.lit(True).alias("_file")), "path", "left")
    ids = found.where("_file").groupBy("doc_id").agg(F.count(F.lit(1)).alias("_paths"))
    counts = chunks.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_chunks"))
    status = (
        F.when(F.col("_file").isNull(), "missing").when(F.col("_paths") > 1, "duplicate_id")
        .when(F.col("error").isNotNull(), "unreadable").otherwise("indexed")
    )
    joined = found.join(ids, "doc_id", "left").join(texts.select("path", "n_words", "error"), "path", "left").join(counts, "doc_id", "left")
    indexed = F.col("status") == "indexed"
    return joined.withColumn("status", status).select(
        "path", "doc_id", "status", F.when(indexed, F.col("n_words")).alias("n_words"),
        F.when(indexed, F.coalesce("_chunks", F.lit(0))).cast("bigint").alias("n_chunks"),
    )


def index_paper_folder(
    spark: SparkSession, manifests: str, papers: str, out: str, model=None, size: int = 1800, overlap: int = 250, num_shards: int = 4,
) -> DataFrame:
    """Index the papers below ``papers`` that the text files below ``manifests`` list; one row per listed path.

    The index under ``out`` is reused if neither files nor parameters have
    changed since it was built.  See :func:`paper_status` for the columns.
    """
    model = model or default_embedder()
    lines, files = read_manifest_files(spark, manifests), files_below(read_papers(spark, papers, "*"), papers)
    source = fingerprint(lines, files)
    if not store.can_reuse(spark, out, build_params(size, overlap, num_shards, model, model.dim, source)):
        index_from_files(lines, files, out, model, size, overlap, num_shards, source=source)
    return paper_status(lines, files, spark.read.parquet(texts_path(out, source)), store.read_chunks(spark, out)[0])


STATE_SCHEMA = "path string, doc_id string, length bigint, modification_time timestamp, error string, n_chunks bigint"


def sync_index(
    lines: DataFrame, files: DataFrame, out: str, model=None, size: int = 1800, overlap: int = 250, num_shards: int = 4,
) -> DataFrame:
    """Bring the index under ``out`` in line with a manifest: ``path, doc_id, action, n_chunks``.

    One row per paper that is indexed before or after: ``added``,
    ``removed`` or ``kept``.  A listed paper is indexed if it is readable and
    no other listed file has its doc_id.  Only new papers, and those whose
    file has changed, are read and embedded; only their shards, and those of
    removed papers, are written anew.  Each index keeps its list of papers
    and its reports under ``states``.  The record comes last, so a stopped run
    leaves the earlier index in use; with nothing to change, nothing is
    written but an empty list of texts.  Other parameters than those of the
    stored index replace all of it.
    """
    spark, model = lines.sparkSession, model or default_embedder()
    params = build_params(size, overlap, num_shards, model, model.dim)
    record = store.current_record(spark, out)
    before = spark.createDataFrame([], STATE_SCHEMA)
    if record and record.state:
        before = spark.read.schema(STATE_SCHEMA).parquet(f"{out}/{record.state}/papers")
    usable = bool(record and record.state) and record.params == store.canonical_params(params)
    builds = store.recorded_builds(record) if usable else {}

    stamp = ["path", "doc_id", "length", "modification_time"]
    existing = _manifest_scan(lines).select("path", "doc_id").join(files.select("path", "length", "modification_time"), "path")
    shared = existing.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    wanted = existing.join(shared, "doc_id", "left_anti").select(*stamp)
    kept = before.where(F.lit(usable)).join(wanted, stamp, "left_semi")
    gone = before.where(F.lit(usable)).join(wanted, stamp, "left_anti")
    new = wanted.join(kept, stamp, "left_anti")

    state = f"states/{uuid4().hex[:12]}"
    texts = materialize(single_spaced(_extract_text(files.join(new.select("path"), "path", "left_semi"))), f"{out}/{state}/texts")
    if usable and texts.isEmpty() and gone.isEmpty():
        after = before
    else:
        readable = texts.where("error IS NULL AND n_words > 0").select("doc_id", "text")
        moved = readable.select("doc_id").unionByName(gone.where("n_chunks > 0").select("doc_id"))
        # At most one value per shard reaches the driver.
        touched = {r.shard for r in moved.select(shard_of("doc_id", num_shards).alias("shard")).distinct().collect()}
        fresh = embed_texts(chunk_words(readable, size, overlap), model).withColumn("shard", shard_of("doc_id", num_shards))
        stay = store.open_builds(spark, out, "chunks", {s: b for s, b in builds.items() if s in touched})
        rows = stay.join(kept.select("doc_id"), "doc_id", "left_semi").select(*CHUNK_COLUMNS).unionByName(fresh.select(*CHUNK_COLUMNS))
        written = store.write_tables(rows, out) if touched else {}

        chunks = store.open_builds(spark, out, "chunks", written)
        counts = chunks.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_chunks"))
        read = new.join(texts.select("path", "error"), "path").join(counts, "doc_id", "left").select(
            *stamp, "error", F.when(F.col("error").isNull(), F.coalesce("_chunks", F.lit(0))).alias("n_chunks"))
        after = materialize(kept.unionByName(read), f"{out}/{state}/papers")

        untouched = {s: b for s, b in builds.items() if s not in touched}
        reports = REP.shard_report_lines(chunks.select("shard"), *shard_statistics(chunks, *default_probes(spark), model.dim, few_triplets=True))
        if untouched:
            stored = spark.read.parquet(f"{out}/{record.state}/report_lines")
            reports = reports.unionByName(stored.where(F.col("shard").isin(list(untouched))))
        REP.write_report_files(materialize(reports, f"{out}/{state}/report_lines"), f"{out}/{state}/reports")
        now = {**untouched, **written}
        store.write_record(spark, out, params, now, list(now), state)

    sides = [side.where("error IS NULL").select("path", "doc_id", F.col("n_chunks").alias(name)) for side, name in ((before, "_old"), (after, "_new"))]
    action = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("kept")
    return sides[0].join(sides[1], ["path", "doc_id"], "full").select(
        "path", "doc_id", action.alias("action"), F.coalesce("_new", "_old").alias("n_chunks"))


def update_vocabulary(spark: SparkSession, out: str) -> DataFrame:
    """Bring the merged vocabulary in line with a synced index: ``word, freq_before, freq_after`` of changed words.

    Only the chunks of papers that were added, removed or replaced since the
    last update are counted; the sums of all others are kept.  Each version
    of the vocabulary bears the number of the index record that it describes.
    """
    now, last = store.last_version(spark, f"{out}/records"), store.last_version(spark, f"{out}/vocabulary")
    vocabulary = spark.createDataFrame([], "word string, freq bigint")
    if last:
        vocabulary = spark.read.parquet(f"{out}/vocabulary/{last}")
    if now == last:
        return vocabulary.limit(0).select("word", F.col("freq").alias("freq_before"), F.col("freq").alias("freq_after"))
    old, new = (store.read_record(spark, out, number) for number in (last, now))
    stamp = ["path", "doc_id", "length", "modification_time"]
    papers = [spark.read.schema(STATE_SCHEMA).parquet(f"{out}/{r.state}/papers").select(*stamp) if r else spark.createDataFrame([], STATE_SCHEMA).select(*stamp)
              for r in (old, new)]
    builds = [store.recorded_builds(record) for record in (old, new)]
    rebuilt = bool(old) and old.params != new.params
    changes = []
    for sign, side, other in ((-1, 0, 1), (1, 1, 0)):
        touched = {shard: build for shard, build in builds[side].items() if builds[other].get(shard) != build}
        changed = papers[side] if rebuilt else papers[side].join(papers[other], stamp, "left_anti")
        chunks = store.open_builds(spark, out, "chunks", touched).join(changed.select("doc_id"), "doc_id", "left_semi")
        changes.append(V.vocab_by_shard(chunks).select("word", (sign * F.col("freq")).alias("change")))
    change = changes[0].unionByName(changes[1]).groupBy("word").agg(F.sum("change").alias("change")).where("change <> 0")
    both = vocabulary.join(change, "word", "full").select(
        "word", F.coalesce("freq", F.lit(0)).alias("freq_before"),
        (F.coalesce("freq", F.lit(0)) + F.coalesce("change", F.lit(0))).alias("freq_after"),
    )
    both = materialize(both, f"{out}/_work/vocabulary-{now}")
    both.where("freq_after > 0").select("word", F.col("freq_after").alias("freq")).write.mode("overwrite").parquet(f"{out}/vocabulary/{now}")
    return both.where("freq_before <> freq_after")


def grow_by_month(
    lines: DataFrame, files: DataFrame, kept: DataFrame, out: str, model=None, size: int = 1800, overlap: int = 250, num_shards: int = 4,
) -> DataFrame:
    """Index the listed papers month by month, remove those not in ``kept``, then merge the segments.

    ``kept`` holds manifest lines.  Papers are read once, and embedded in
    the step of the month (UTC) in which their file was last changed.
    Returns one row per step: ``step, action, month, n_papers, n_chunks``.
    """
    spark, model = lines.sparkSession, model or default_embedder()
    found = _manifest_scan(lines).select("path", "doc_id").join(files.select("path", "modification_time"), "path")
    shared = found.groupBy("doc_id").agg(F.count("*").alias("_n")).where("_n > 1")
    wanted = found.join(shared, "doc_id", "left_anti").select("path", month_of("modification_time").alias("month"))
    texts = single_spaced(_extract_text(files.join(wanted.select("path"), "path", "left_semi"))).join(wanted, "path")
    papers = materialize(texts.where("error IS NULL"), f"{out}/_work/texts")

    index, steps = SegmentedIndex(spark, f"{out}/index"), []
    counts = papers.groupBy("month").agg(F.count("*").alias("n")).orderBy("month").collect()  # one row per month
    for month, n in counts:
        new = papers.where((F.col("month") == month) & (F.col("n_words") > 0)).select("doc_id", "text")
        index.add(embed_texts(chunk_words(new, size, overlap), model).withColumn("shard", shard_of("doc_id", num_shards)))
        steps.append(("add", month, n, index.count_chunks()))
    gone = papers.join(_manifest_scan(kept).select("path"), "path", "left_anti").select("doc_id")
    index.remove(gone)
    steps.append(("remove", None, gone.count(), index.count_chunks()))
    index.merge()
    steps.append(("merge", None, 0, index.count_chunks()))
    rows = [(number, *step) for number, step in enumerate(steps, 1)]
    return spark.createDataFrame(rows, "step int, action string, month date, n_papers bigint, n_chunks bigint")


def grow_index(spark: SparkSession, folder: str, kept_list: str = "batch_a.txt") -> DataFrame:
    """Grow an index by each month's papers, remove those that ``kept_list`` does not name, and tidy it."""
    lines = _lines(spark, folder)
    kept = lines.where(F.col("list_name") == kept_list)
    return grow_by_month(lines, _files(spark, folder), kept, work_dir(spark, "growing-index"))


def _chunk_params(num_shards: int = 4) -> dict:
    """Parameters of an index of ready-made chunks, whose windows and model are those of the records."""
    return {"size": "recorded", "overlap": "recorded", "num_shards": num_shards, "model": "recorded", "dim": DEFAULT_DIM}


def write_index(spark: SparkSession, folder: str) -> DataFrame:
    """Store the decoded chunks with their search tables and manifest; return the stored rows."""
    out = work_dir(spark, "index")
    store.write_index(inputs.chunks(spark, folder), out, _chunk_params())
    chunks, _ = store.read_chunks(spark, out)
    return chunks


def read_index(spark: SparkSession, folder: str, skip_unreadable: bool = False) -> DataFrame:
    """Open a stored index of the decoded chunks as one table (skipped files are stored as warnings)."""
    out = work_dir(spark, "index")
    store.write_index(inputs.chunks(spark, folder), out, _chunk_params())
    chunks, skipped = store.read_chunks(spark, out, skip_unreadable)
    spark.createDataFrame([(f,) for f in skipped], "file string").write.mode("overwrite").parquet(f"{out}/_warnings")
    return chunks


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored shard: location, chunk and document counts, status and build parameters."""
    out = work_dir(spark, "index")
    return store.write_index(inputs.chunks(spark, folder), out, _chunk_params())


def chunk_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the chunks as JSON Lines, then decode the files back into chunks."""
    out = work_dir(spark, "chunk-json")
    write_json_lines(inputs.chunks(spark, folder), out)
    return read_json_lines(spark, out).chunks


def reshard(chunks: DataFrame, num_shards: int) -> DataFrame:
    """Chunks with ``new_shard`` from the Java hash and the new shard's vocabulary size."""
    moved = chunks.withColumn("new_shard", shard_of("doc_id", num_shards))
    vocab = V.vocab_by_shard(moved.select(F.col("new_shard").alias("shard"), "text"))
    sizes = vocab.groupBy("shard").agg(F.count(F.lit(1)).alias("n_vocab")).withColumnRenamed("shard", "new_shard")
    return moved.join(F.broadcast(sizes), "new_shard", "left").select(
        "doc_id", "chunk_id", F.col("shard").alias("old_shard"), "new_shard",
        F.coalesce("n_vocab", F.lit(0)).cast("bigint").alias("n_vocab"),
    )


def reshard_index(spark: SparkSession, folder: str, num_shards: int = 16) -> DataFrame:
    """Redistribute the stored index over ``num_shards`` shards and rebuild its tables and reports."""
    out = work_dir(spark, "index")
    chunks = materialize(inputs.chunks(spark, folder), f"{out}/_work/source")
    moved = reshard(chunks, num_shards)
    builds = store.write_tables(chunks.withColumn("shard", shard_of("doc_id", num_shards)), out)
    pairs = read_table(spark, folder, "word_pairs").select("pair_id", "word1", "word2")
    triplets = read_table(spark, folder, "word_triplets").select("triplet_id", "a", "b", "c")
    stored = chunks.withColumn("shard", shard_of("doc_id", num_shards)).select(*CHUNK_COLUMNS)
    lines = materialize(REP.shard_report_lines(stored.select("shard"), *shard_statistics(stored, pairs, triplets)), f"{out}/report_lines")
    REP.write_report_files(lines, f"{out}/reports")
    store.write_record(spark, out, _chunk_params(num_shards), builds, list(builds))
    return moved


def answer_question(
    spark: SparkSession, lines: DataFrame, files: DataFrame, out: str, question: str = DEFAULT_QUESTION,
    k: int = 4, embedder=None, chat=None, size: int = 1800, overlap: int = 250, num_shards: int = 4,
) -> DataFrame:
    """Build or reuse the index, merge the shard statistics, then answer one question.

    Returns one row: ``query, hits`` (``doc_id#chunk_id`` in rank order),
    ``context, answer, error``.  Hits are logged with 200-character
    snippets under ``<out>/answers``.
    """
    embedder = embedder or default_embedder()
    dim = getattr(embedder, "dim", None) or DEFAULT_DIM
    params = build_params(size, overlap, num_shards, embedder, dim)
    if not store.can_reuse(spark, out, params):
        index_from_files(lines, files, out, embedder, size, overlap, num_shards)
    report_lines = spark.read.parquet(f"{out}/report_lines").withColumn("line_id", F.lit(0).cast("bigint"))
    REP.write_merged_stats(report_lines, f"{out}/merged-stats")

    chunks = store.read_chunks(spark, out)[0]
    index = S.SearchIndex(
        postings=store.open_table(spark, out, "postings"), shard_stats=store.open_table(spark, out, "shard_stats")
    )
    q = spark.createDataFrame([(0, question)], "query_id bigint, query string")
    hits = materialize(S.search_hits(S.bm25_search(index, q, k), chunks), f"{out}/answers/hits")
    prompts = rag.build_prompt(rag.build_context(q, hits, chunks), q)
    answered = rag.answer(prompts, chat or default_chat())
    hit_list = hits.groupBy("query_id").agg(
        F.expr("listagg(concat(doc_id, '#', cast(chunk_id as string)), ',') WITHIN GROUP (ORDER BY rank)").alias("hits")
    )
    result = answered.join(hit_list, "query_id", "left").join(q, "query_id").select(
        "query", F.coalesce("hits", F.lit("")).alias("hits"), "context", "answer", "error"
    )
    return materialize(result, f"{out}/answers/result")


def index_and_answer(
    spark: SparkSession, folder: str, index: str | None = None, question: str = DEFAULT_QUESTION, embedder=None, chat=None,
) -> DataFrame:
    """The single entry run over a folder's manifest and uploads: index them, then answer one question.

    An index kept under ``index`` is reused by later runs.
    """
    out = index or work_dir(spark, "index")
    return answer_question(spark, _lines(spark, folder), _files(spark, folder), out, question, embedder=embedder, chat=chat)
