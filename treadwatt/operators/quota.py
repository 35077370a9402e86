"""Per-client request quotas over the API request log.

A client is named by the first hop of ``X-Forwarded-For``, else its peer address. Each
client's requests are judged in order by a small state machine: a fixed window that
restarts at the first request after it ends, escalating penalties for going over the
limit, a permanent block after enough violations, and a violation reset after a quiet
day. The machine is sequential per client, but a client's history falls into pieces that
start from a fresh state: after a silence of one window that comes long enough after the
last possible violation, nothing of the past matters (except a permanent block). The log
is cut there, each piece is hash-partitioned on (client, piece start) and sorted within
partitions, and ``mapInPandas`` walks the pieces' Arrow batches, holding one piece's state
at a time. A client with most of the traffic is thus walked by many tasks at once. A
piece with no window-sized bucket busy enough to hold a violation needs no walk: all of
its requests are allowed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..config import DEFAULT_AS_OF, DEFAULT_QUOTA, QuotaRules
from ..functions.text import jvm_trim

API_PREFIX = "/api/v1/"
UNKNOWN_CLIENT = "unknown"
MINUTE_MICROS = 60_000_000


def attribute_requests(requests: DataFrame, prefix: str = API_PREFIX) -> DataFrame:
    """API requests (path starting with the prefix, case-sensitive) named by client:
    the first comma-separated hop of ``forwarded_for``, trimmed, when present and not
    empty; else ``remote_addr`` when not blank; else ``unknown``."""
    fwd = F.col("forwarded_for")
    hop = jvm_trim(F.substring_index(fwd, ",", 1))
    from_fwd = F.when(fwd.isNotNull() & ~fwd.rlike(r"^\s*$") & (hop != ""), hop)
    remote = F.col("remote_addr")
    from_remote = F.when(remote.isNotNull() & ~remote.rlike(r"^\s*$"), remote)
    return (requests.filter(F.col("path").startswith(prefix))
            .select("request_id", "ts", F.coalesce(from_fwd, from_remote, F.lit(UNKNOWN_CLIENT)).alias("client")))


@dataclass
class ClientState:
    """Quota state of one client; times are epoch microseconds."""

    window_start: int
    request_count: int = 0
    violation_count: int = 0
    first_violation_at: int | None = None
    penalty_until: int | None = None
    permanently_blocked: bool = False
    last_seen_at: int | None = None

    def as_row(self) -> tuple:
        return (self.window_start, self.request_count, self.violation_count, self.first_violation_at,
                self.penalty_until, self.permanently_blocked, self.last_seen_at)


@dataclass
class QuotaMachine:
    """Applies the quota rules to one client's requests in order."""

    rules: QuotaRules = field(default_factory=lambda: DEFAULT_QUOTA)

    def start(self, ts: int) -> ClientState:
        return ClientState(window_start=ts)

    def forgotten_at(self, s: ClientState) -> int | None:
        """The time from which a request is judged as if the client were new, unless it comes
        before that one; None if the client is blocked for good."""
        if s.permanently_blocked:
            return None
        reset = 0 if s.first_violation_at is None else s.first_violation_at + self.rules.reset_hours * 60 * MINUTE_MICROS
        return max(s.window_start + self.rules.window_seconds * 1_000_000, s.penalty_until or 0, reset)

    def decide(self, s: ClientState, ts: int) -> bool:
        r = self.rules
        s.last_seen_at = ts
        if s.permanently_blocked:
            return False
        if s.penalty_until is not None and ts < s.penalty_until:
            return False
        if s.first_violation_at is not None and ts - s.first_violation_at >= r.reset_hours * 60 * MINUTE_MICROS:
            s.violation_count = 0
            s.first_violation_at = None
        if ts - s.window_start >= r.window_seconds * 1_000_000:
            s.window_start = ts
            s.request_count = 0
        s.request_count += 1
        if s.request_count <= max(1, r.limit):
            return True
        if s.first_violation_at is None:
            s.first_violation_at = ts
        s.violation_count += 1
        step = min(max(s.violation_count - 1, 0), len(r.penalty_minutes) - 1)
        s.penalty_until = ts + r.penalty_minutes[step] * MINUTE_MICROS
        if s.violation_count >= r.block_after:
            s.permanently_blocked = True
        return False


DECISION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("client", T.StringType()),
    T.StructField("allowed", T.BooleanType()),
])

STATE_FIELDS = ("window_start", "request_count", "violation_count", "first_violation_at", "penalty_until",
                "permanently_blocked", "last_seen_at")

STATE_MICROS_SCHEMA = T.StructType([
    T.StructField("client_ip", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("request_count", T.IntegerType()),
    T.StructField("violation_count", T.IntegerType()),
    T.StructField("first_violation_at", T.LongType()),
    T.StructField("penalty_until", T.LongType()),
    T.StructField("permanently_blocked", T.BooleanType()),
    T.StructField("last_seen_at", T.LongType()),
])


def state_horizon_micros(rules: QuotaRules) -> int:
    """How long after its last possible violation a client's quota state is forgotten:
    the longest of the window, the longest penalty and the violation reset."""
    return max(rules.window_seconds * 1_000_000, max(rules.penalty_minutes) * MINUTE_MICROS,
               rules.reset_hours * 60 * MINUTE_MICROS)


def can_block(rules: QuotaRules) -> bool:
    """Whether a permanent block is reachable. The n-th violation comes no earlier than the
    end of the (n-1)-th penalty, so when the first ``block_after - 1`` penalties already
    last as long as the violation reset, the count is always cleared before it reaches
    ``block_after``."""
    steps = [rules.penalty_minutes[min(n, len(rules.penalty_minutes) - 1)] for n in range(rules.block_after - 1)]
    return sum(steps) * MINUTE_MICROS < rules.reset_hours * 60 * MINUTE_MICROS


def segment_history(attributed: DataFrame, rules: QuotaRules) -> DataFrame:
    """The attributed requests with ``_t`` (epoch microseconds) and ``_seg``, the start of
    an independent piece of the client's history.

    A piece starts at a request that follows a silence of at least one window and comes a
    state horizon after the last request that could have been a violation. There the
    window restarts, any penalty has passed and violations are cleared, so the piece can
    be judged from a fresh state (a permanent block, if the rules allow one, is carried
    over separately). A violation needs more than ``limit`` requests within one window,
    hence within two neighbouring window-sized buckets, so only buckets where those two
    counts add up beyond the limit can hold one.

    The cut points come from per-client bucket summaries (count, first and last time),
    an aggregate combined map-side, whose size follows the time span, not the request
    volume. Each request finds its piece by an equi-join on (client, bucket), so a client
    with most of the traffic is spread over many keys.

    ``_hot_piece`` marks pieces with a bucket that could hold a violation; every request
    of any other piece is allowed (it starts from a fresh state and never exceeds the
    limit). ``_last_piece`` marks each client's last piece, whose end state is the
    client's."""
    width = rules.window_seconds * 1_000_000
    limit = max(1, rules.limit)
    keyed = attributed.select("request_id", "client", F.unix_micros("ts").alias("_t")) \
        .withColumn("_b", F.floor(F.col("_t") / F.lit(width)).cast("long"))
    buckets = keyed.groupBy("client", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    by_client = Window.partitionBy("client").orderBy("_b")
    before = by_client.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_client.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_b, prev_n, prev_last = (F.lag(c).over(by_client) for c in ("_b", "_n", "_last"))
    hot = (F.col("_n") + F.when(prev_b == F.col("_b") - 1, prev_n).otherwise(F.lit(0))) > F.lit(limit)
    marked = buckets.withColumns({"_hot": hot, "_prev_last": prev_last})
    last_hot = F.max(F.when(F.col("_hot"), F.col("_last"))).over(before)
    cut = (F.col("_prev_last").isNull()
           | (((F.col("_first") - F.col("_prev_last")) >= F.lit(width))
              & (last_hot.isNull() | ((F.col("_first") - last_hot) >= F.lit(state_horizon_micros(rules))))))
    pieces = marked.withColumn("_cut", cut) \
        .select("client", "_b", "_hot", F.max(F.when(F.col("_cut"), F.col("_b"))).over(upto).alias("_seg"))
    flags = pieces.select(
        "client", "_b", "_seg",
        (F.max(F.col("_hot").cast("int")).over(Window.partitionBy("client", "_seg")) == 1).alias("_hot_piece"),
        (F.col("_seg") == F.max("_seg").over(Window.partitionBy("client"))).alias("_last_piece"))
    return keyed.join(flags, ["client", "_b"]).select("request_id", "client", "_t", "_seg", "_hot_piece",
                                                      "_last_piece")


def _ordered(segmented: DataFrame, num_partitions: int | None) -> DataFrame:
    keys = ("client", "_seg")
    parts = segmented.repartition(num_partitions, *keys) if num_partitions else segmented.repartition(*keys)
    return parts.sortWithinPartitions("client", "_seg", "_t", "request_id")


_NULLABLE_INTS = {"window_start": "Int64", "request_count": "Int32", "violation_count": "Int32",
                  "first_violation_at": "Int64", "penalty_until": "Int64", "last_seen_at": "Int64"}

WALK_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("client", T.StringType()),
    T.StructField("_seg", T.LongType()),
    T.StructField("allowed", T.BooleanType()),
])

PIECE_STATE_SCHEMA = T.StructType([T.StructField("_seg", T.LongType()), *STATE_MICROS_SCHEMA.fields])


def _state_frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["_seg", "client_ip", *STATE_FIELDS]).astype(_NULLABLE_INTS)


def _walk(batches: Iterator[pd.DataFrame], rules: QuotaRules, emit_state: bool) -> Iterator[pd.DataFrame]:
    """Walks sorted (client, piece) runs, each from a fresh state; yields decisions, or
    the state at the end of every walked piece. Only pieces that could hold a violation
    run the machine (and, for states, each client's last piece); the other rows are
    allowed in bulk."""
    machine = QuotaMachine(rules)
    key, state = None, None
    for pdf in batches:
        clients = pdf["client"].tolist()
        segs = pdf["_seg"].tolist()
        times = pdf["_t"].tolist()
        needed = pdf["_hot_piece"] | pdf["_last_piece"] if emit_state else pdf["_hot_piece"]
        allowed = np.ones(len(pdf), dtype=bool)
        finished = []
        for i in np.flatnonzero(needed.to_numpy()):
            c, g, t = clients[i], segs[i], times[i]
            if (c, g) != key:
                if state is not None and emit_state:
                    finished.append((key[1], key[0], *state.as_row()))
                key, state = (c, g), machine.start(t)
            allowed[i] = machine.decide(state, t)
        if emit_state:
            if finished:
                yield _state_frame(finished)
        else:
            yield pd.DataFrame({"request_id": pdf["request_id"], "client": pdf["client"], "_seg": pdf["_seg"],
                                "allowed": allowed})
    if emit_state and state is not None:
        yield _state_frame([(key[1], key[0], *state.as_row())])


def _walked(attributed: DataFrame, rules: QuotaRules, num_partitions: int | None, emit_state: bool) -> DataFrame:
    schema = PIECE_STATE_SCHEMA if emit_state else WALK_SCHEMA
    return _ordered(segment_history(attributed, rules), num_partitions).mapInPandas(
        lambda it: _walk(it, rules, emit_state), schema)


def quota_decisions(attributed: DataFrame, rules: QuotaRules = DEFAULT_QUOTA,
                    num_partitions: int | None = None) -> DataFrame:
    """One row per attributed request: allowed or denied, judged per client in
    (ts, request_id) order.

    Each independent piece of a client's history is walked in its own task. When the
    rules allow a permanent block, every piece after a client's first blocking piece is
    denied; the blocking pieces are found from the piece states, one row per piece."""
    walked = _walked(attributed, rules, num_partitions, emit_state=False)
    if not can_block(rules):
        return walked.select("request_id", "client", "allowed")
    blocked = (_walked(attributed, rules, num_partitions, emit_state=True)
               .filter(F.col("permanently_blocked"))
               .groupBy(F.col("client_ip").alias("client")).agg(F.min("_seg").alias("_block_seg")))
    after_block = F.coalesce(F.col("_seg") > F.col("_block_seg"), F.lit(False))
    return (walked.join(blocked, "client", "left")
            .select("request_id", "client", (F.col("allowed") & ~after_block).alias("allowed")))


def client_summary(decisions: DataFrame) -> DataFrame:
    """Per client: requests, allowed, denied and the denial rate in percent, to review
    which clients run into the quota. A partial aggregate, so a busy client costs one
    row per task."""
    return (decisions.groupBy("client")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("allowed")).alias("allowed"))
            .select("client", "requests", "allowed", (F.col("requests") - F.col("allowed")).alias("denied"),
                    ((F.col("requests") - F.col("allowed")) / F.col("requests") * 100.0).alias("denied_pct")))


def _state_times(df: DataFrame) -> DataFrame:
    return df.select("client_ip", *[
        F.timestamp_micros(F.col(c)).alias(c) if c in ("window_start", "first_violation_at", "penalty_until",
                                                         "last_seen_at") else F.col(c)
        for c in STATE_FIELDS])


def quota_state(attributed: DataFrame, rules: QuotaRules = DEFAULT_QUOTA,
                num_partitions: int | None = None) -> DataFrame:
    """Each client's quota state after its whole log (no expiry during the run).

    Combined from the state at the end of each piece: the last piece's window and
    violations, the latest penalty ever set (a penalty time is kept once passed) and the
    latest request seen; or, for a client blocked for good, the state of its first
    blocking piece with the latest request seen."""
    pieces = _walked(attributed, rules, num_partitions, emit_state=True)
    fields = [F.col(c) for c in STATE_FIELDS]
    last = F.max_by(F.struct(*fields), F.col("_seg"))
    first_block = F.min(F.when(F.col("permanently_blocked"), F.struct(F.col("_seg"), *fields)))
    per_client = pieces.groupBy("client_ip").agg(
        last.alias("_last"), first_block.alias("_block"),
        F.max("penalty_until").alias("_penalty"), F.max("last_seen_at").alias("_seen"))
    blocked = F.col("_block").isNotNull()
    columns = {c: F.when(blocked, F.col(f"_block.{c}")).otherwise(F.col(f"_last.{c}")) for c in STATE_FIELDS}
    columns["penalty_until"] = F.when(blocked, F.col("_block.penalty_until")).otherwise(F.col("_penalty"))
    columns["permanently_blocked"] = blocked
    columns["last_seen_at"] = F.col("_seen")
    raw = per_client.select("client_ip", *[columns[c].alias(c) for c in STATE_FIELDS])
    return _state_times(raw)


def expire_idle_clients(state: DataFrame, as_of: dt.datetime | None = None,
                        idle_minutes: int = DEFAULT_QUOTA.idle_minutes) -> DataFrame:
    """Client state without idle clients: those last seen more than ``idle_minutes``
    before ``as_of`` are dropped unless blocked for good or still under penalty."""
    now = as_of or DEFAULT_AS_OF
    now = now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)
    now_lit = F.timestamp_micros(F.lit(int(now.timestamp() * 1_000_000)))
    cutoff = F.timestamp_micros(F.lit(int(now.timestamp() * 1_000_000) - idle_minutes * MINUTE_MICROS))
    keep = (F.col("permanently_blocked") | (F.col("penalty_until") >= now_lit)
            | (F.col("last_seen_at") >= cutoff))
    return state.filter(F.coalesce(keep, F.lit(False)))
