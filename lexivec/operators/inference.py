"""Model calls as distributed batch operators.

A model is a small picklable object shipped to the executors:

* an embedding model has ``embed(texts) -> list[list[float]]`` and the width
  ``dim`` of its vectors;
* a chat model has ``chat(messages) -> str`` where ``messages`` is a list
  of ``{"role": ..., "content": ...}`` dicts.

Two kinds are provided.  The HTTP adapters speak the JSON protocol of a
local model server (``POST /api/embed`` with ``{model, input}`` returning
``{embeddings}``; ``POST /api/chat`` with ``{model, messages, stream:false}``
returning ``{message: {content}}``); their transport is a function that can
be replaced.  The deterministic stand-ins need no server: feature hashing
for embeddings (Weinberger et al., 2009) and an extractive reply for chat.

Operators run the calls with ``mapInArrow``.  Rows are dealt out to a set
number of tasks first, since small tables would otherwise end up in one.
Chat calls follow :class:`CallPolicy`: each task keeps several open at once,
repeats failed ones, and all tasks together stay within the policy's limits.
A reply with the wrong number or width of vectors fails the task instead of
silently dropping rows.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import threading
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.vectors import l2_normalize
from ..session import ship_package

Transport = Callable[[str, dict, float], dict]

ROWS_AT_ONCE = 256

_STAT_TOKEN = re.compile(r"[a-z0-9]+")


def http_transport(url: str, payload: dict, timeout: float) -> dict:
    """POST ``payload`` as JSON and decode the JSON reply, which must be complete within ``timeout`` seconds."""
    deadline = time.monotonic() + timeout
    req = urllib.request.Request(
        url, data=json.dumps(payload).encode("utf-8"), headers={"Content-Type": "application/json"}
    )
    parts = []
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        while part := resp.read1():
            parts.append(part)
            if time.monotonic() > deadline:
                raise TimeoutError(f"no complete reply within {timeout} seconds")
    return json.loads(b"".join(parts).decode("utf-8"))


class HashingEmbedder:
    """Feature-hashing embeddings of the statistics tokens of a text.

    For each token, ``h`` is the first 8 hex digits of its MD5 as an
    integer; the token adds 1 to slot ``h % dim`` when ``h // dim`` is even
    and subtracts 1 otherwise.  Equal texts give equal vectors.
    """

    def __init__(self, dim: int = 128):
        self.dim = dim
        self.name = f"hashing-{dim}"

    def embed(self, texts: list[str]) -> list[list[float]]:
        out = []
        for text in texts:
            vec = [0.0] * self.dim
            for tok in _STAT_TOKEN.findall((text or "").lower()):
                if 2 <= len(tok) <= 25:
                    slot, sign = _hashed_slot(tok, self.dim)
                    vec[slot] += sign
            out.append(vec)
        return out


@functools.lru_cache(maxsize=1 << 16)
def _hashed_slot(token: str, dim: int) -> tuple[int, float]:
    """Slot and sign of one token (memoised per worker process; the vocabulary repeats across texts)."""
    h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)
    return h % dim, 1.0 if (h // dim) % 2 == 0 else -1.0


class HttpEmbedder:
    """Embeddings from a model server's ``/api/embed`` endpoint."""

    def __init__(self, host: str, model: str, dim: int, timeout_s: float = 900.0,
                 transport: Transport | None = None):
        self.host, self.name, self.dim, self.timeout_s = host.rstrip("/"), model, dim, timeout_s
        self.transport = transport or http_transport

    def embed(self, texts: list[str]) -> list[list[float]]:
        reply = self.transport(f"{self.host}/api/embed", {"model": self.name, "input": list(texts)}, self.timeout_s)
        vectors = reply.get("embeddings") if isinstance(reply, dict) else None
        if not isinstance(vectors, list):
            raise RuntimeError("the model server sent no list of embeddings")
        return vectors


class ExtractiveChat:
    """A stand-in chat model: replies with the first words of the last message, after its instruction.

    An instruction is a first paragraph that ends in a colon.
    """

    def __init__(self, n_words: int = 30):
        self.n_words = n_words
        self.name = f"extractive-{n_words}"

    def chat(self, messages: list[dict]) -> str:
        last = messages[-1]["content"] if messages else ""
        first, _, rest = (last or "").partition("\n\n")
        return " ".join((rest if first.endswith(":") else last or "").split()[: self.n_words])


class HttpChat:
    """Replies from a model server's ``/api/chat`` endpoint (not streamed)."""

    def __init__(self, host: str, model: str, timeout_s: float = 900.0, transport: Transport | None = None):
        self.host, self.name, self.timeout_s = host.rstrip("/"), model, timeout_s
        self.transport = transport or http_transport

    def chat(self, messages: list[dict]) -> str:
        payload = {"model": self.name, "messages": messages, "stream": False}
        reply = self.transport(f"{self.host}/api/chat", payload, self.timeout_s)
        try:
            content = reply["message"]["content"]
        except (KeyError, TypeError) as exc:
            raise RuntimeError("the model server sent no message") from exc
        if not isinstance(content, str):
            raise RuntimeError("the model server's message is not text")
        return content


def _checked_vectors(model, texts: list[str]) -> list[list[float]]:
    vectors = model.embed(texts)
    if len(vectors) != len(texts):
        raise RuntimeError(f"embedding reply has {len(vectors)} vectors for {len(texts)} texts")
    for v in vectors:
        if len(v) != model.dim:
            raise RuntimeError(f"embedding of width {len(v)}, expected {model.dim}")
    return vectors


def embed_texts(
    df: DataFrame, model, text_col: str = "text", out_col: str = "vec", batch_size: int = 64
) -> DataFrame:
    """Add ``out_col``: the model's vector of ``text_col`` scaled to unit length (zeros kept).

    Each task sends its distinct texts in batches of at most ``batch_size``;
    vectors are paired back by position and checked for count and width.
    """
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + [T.StructField("_raw", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch[text_col], "").dictionary_encode()
            unique = texts.dictionary
            found = np.empty((len(unique), model.dim))
            for i in range(0, len(unique), batch_size):
                found[i : i + batch_size] = _checked_vectors(model, unique[i : i + batch_size].to_pylist())
            vectors = found[texts.indices.to_numpy()]
            ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * model.dim)
            raw = pa.ListArray.from_arrays(ends, pa.array(vectors.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, raw], [*batch.schema.names, "_raw"])

    out = df.mapInArrow(run, schema)
    return out.withColumn(out_col, l2_normalize("_raw").cast("array<float>")).drop("_raw")


@dataclass(frozen=True)
class CallPolicy:
    """How a job calls a model service.

    ``max_open``: calls open at any time, in all tasks together;
    ``tries``: calls made for one row before its error is kept;
    ``wait_s``: pause before the second try, doubled before each further one;
    ``per_second``: calls begun per second, in all tasks together (None: any number);
    ``per_task``: calls that one task keeps open; the number of tasks follows from it.

    How long a call may take is up to the model (``timeout_s`` of the adapters).
    """

    max_open: int = 8
    tries: int = 1
    wait_s: float = 1.0
    per_second: float | None = None
    per_task: int = 2


class Caller:
    """One task's share of a policy: ``threads`` calls at once, begun at least ``gap_s`` apart."""

    def __init__(self, model, policy: CallPolicy, threads: int, gap_s: float):
        self.model, self.policy, self.threads, self.gap_s = model, policy, threads, gap_s
        self.lock, self.next_start = threading.Lock(), 0.0

    def _pace(self) -> None:
        with self.lock:
            start = max(self.next_start, time.monotonic())
            self.next_start = start + self.gap_s
        time.sleep(max(0.0, start - time.monotonic()))

    def ask(self, messages: list[dict]) -> tuple[str | None, str | None, int]:
        """The reply, the last error if there is none, and the number of calls made."""
        for number in range(1, self.policy.tries + 1):
            self._pace()
            try:
                return self.model.chat(messages), None, number
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            if number < self.policy.tries:
                time.sleep(self.policy.wait_s * 2 ** (number - 1))
        return None, error, self.policy.tries


def generate(df: DataFrame, model, messages_col: str = "messages", policy: CallPolicy = CallPolicy()) -> DataFrame:
    """Add ``answer``, ``error`` and ``n_calls``: the chat model's reply to each row's messages.

    A row whose calls all fail has a null answer and a non-empty error; other
    rows are unaffected.  Store the result before it is used twice, or the
    calls are made again.
    """
    ship_package(df.sparkSession)
    threads = min(policy.per_task, policy.max_open)
    tasks = policy.max_open // threads
    gap_s = tasks / policy.per_second if policy.per_second else 0.0
    added = [("answer", T.StringType()), ("error", T.StringType()), ("n_calls", T.IntegerType())]
    schema = T.StructType(df.schema.fields + [T.StructField(*column) for column in added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caller = Caller(model, policy, threads, gap_s)
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):  # long talks: few of them at a time as Python objects
                    rows = batch.slice(start, ROWS_AT_ONCE)
                    talks = [[{"role": m["role"], "content": m["content"] or ""} for m in talk or []] for talk in rows[messages_col].to_pylist()]
                    answers, errors, calls = zip(*pool.map(caller.ask, talks))
                    replies = [pa.array(answers, pa.string()), pa.array(errors, pa.string()), pa.array(calls, pa.int32())]
                    yield pa.RecordBatch.from_arrays([*rows.columns, *replies], [*rows.schema.names, *(name for name, _ in added)])

    return df.repartition(tasks).mapInArrow(run, schema)


def messages_column(*pairs) -> "F.Column":
    """``array<struct<role, content>>`` from (role, content-column) pairs."""
    return F.array(*[F.struct(F.lit(r).alias("role"), c.alias("content")) for r, c in pairs])
