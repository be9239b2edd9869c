"""Pareto-optimal journeys from selected stations over one service day, subject to the feed's transfer rules.

A transfer within a station takes five minutes unless a rule overrides it, and a transfer between stations
requires a rule. A rule references two platforms or stations, and either two trips or none. Trip-specific rules
take precedence over generic ones, then platform rules over station rules, then the strictest rule applies. An
in-seat transfer does not count as a transfer, and its rule may omit the stops, which default to the last stop of
one trip and the first stop of the other. All other rules that lack a stop or reference a single trip are
ignored, as are arrivals timed before an earlier departure of the same trip.

The search runs over *nodes*, where passengers wait: a platform referenced by a rule, all remaining platforms of
a station combined, or a single call whose rule differs from that of its platform. Each iteration boards trips at
the newly reached nodes, scans those trips once, and applies one transfer. Work is partitioned by node and by
trip, so even a single-origin search uses the whole cluster and no table is collected on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.codes import (
    TRANSFER_IMPOSSIBLE,
    TRANSFER_STAY_SEATED,
    TRANSFER_TIMED,
)
from signalbox.functions.times import MINUTE
from signalbox.operators.calls import trip_call_ordering
from signalbox.operators.graphs import find_roots
from signalbox.operators.network import DEFAULT_TRANSFER_SECONDS
from signalbox.operators.ordered import (
    Ordering,
    integer_chunk_id,
    max_before,
    sum_before,
    sum_of_group,
)
from signalbox.operators.relational import (
    filter_not_null,
    get_max_row_per_key,
    join_lookup,
    union_all,
)
from signalbox.sources.scratch import materialize, materialize_and_measure

_NEVER = 10**9
_SLOT = 10 * MINUTE
_ENDS = ("from", "to")
_ON_TRAIN = ["train", "leg", "stop_sequence"]
_BOARDABLE = "boards AND departs IS NOT NULL AND NOT is_last"
_FOR_ANY_TRIP = "from_trip_id IS NULL AND to_trip_id IS NULL"


def find_pareto_journeys(
    calls: DataFrame,
    transfers: DataFrame,
    origins: DataFrame,
    transfer_seconds: int = DEFAULT_TRANSFER_SECONDS,
) -> DataFrame:
    """Return the journeys that are Pareto-optimal for latest departure, earliest arrival and fewest transfers.

    ``calls`` is the output of ``network.get_calls_on_date``. Journeys start at each ``station_id`` in ``origins``
    at any time of day, with no limit on transfers. The result size scales with origins times destinations.
    """
    rules = _build_transfer_rules(transfers, transfer_seconds)
    calls = _assign_node_ids(calls, rules)
    trip_rules = materialize(_match_trip_transfer_rules(rules, calls))
    edges = materialize(
        _build_transfer_edges(
            calls,
            materialize(
                _compute_platform_transfer_times(rules, calls, transfer_seconds)
            ),
            trip_rules,
        )
    )
    in_seat_transfers = trip_rules.filter("allows AND NOT is_change")
    calls = materialize(_assign_train_legs(calls, in_seat_transfers))
    boardings = _shuffle_join(
        calls.filter(_BOARDABLE), origins, "station_id", "left_semi"
    )
    boardings = materialize(
        boardings.selectExpr("station AS origin", "departs AS left_at", *_ON_TRAIN)
    )
    journeys = _TimetableGraph.of(calls, edges, in_seat_transfers).search(boardings)

    station_lookup = materialize(calls.select("station", "station_id").distinct())
    for node_col, station_col in (("origin", "from_station"), ("node", "to_station")):
        journeys = _shuffle_join(
            journeys, station_lookup.toDF(node_col, station_col), node_col, "inner"
        )
    return journeys.filter("node != origin").selectExpr(
        "from_station",
        "to_station",
        "left_at AS departure_seconds",
        "time AS arrival_seconds",
        "bigint(nb_changes) AS nb_changes",
    )


@dataclass(frozen=True, eq=False)
class _TimetableGraph:
    """Graph representation of one day's timetable. Journeys are keyed by ``origin`` and departure time ``left_at``."""

    departures: DataFrame
    arrivals: DataFrame
    seated_links: DataFrame
    changes: DataFrame
    along_train: Ordering
    last_departure: int

    @classmethod
    def of(
        cls, calls: DataFrame, edges: DataFrame, in_seat_transfers: DataFrame
    ) -> _TimetableGraph:
        departure_nodes, arrival_nodes = (
            edges.selectExpr(f"{node} AS call", f"{node} AS own_node").distinct()
            for node in ("next_node", "node")
        )
        boardable = calls.filter(_BOARDABLE).join(
            _disable_broadcast(departure_nodes), "call", "left"
        )
        nodes = F.explode(F.array_compact(F.array("platform", "own_node"))).alias(
            "node"
        )
        departures, last_departure = materialize_and_measure(
            boardable.select(
                nodes, F.expr(f"departs div {_SLOT} AS slot"), "departs", *_ON_TRAIN
            ),
            F.max("departs"),
        )
        seated_links = materialize(_build_cross_train_links(in_seat_transfers, calls))
        arrivals = (
            calls.filter("arrives IS NOT NULL AND NOT is_first")
            .join(_disable_broadcast(arrival_nodes), "call", "left")
            .join(
                _disable_broadcast(
                    seated_links.selectExpr("call", "true AS runs_on").distinct()
                ),
                "call",
                "left",
            )
            .withColumn(
                "node", F.expr("if(alights, coalesce(own_node, platform), NULL)")
            )
            .select(*_ON_TRAIN, "call", "arrives", "node", "runs_on")
        )
        # Model exiting the station as a regular transfer edge to a sink node with no departures.
        exit_edges = calls.selectExpr(
            "explode(array(call, platform)) AS node",
            "station AS next_node",
            "0 AS seconds",
        )
        edges = materialize(union_all([edges, exit_edges.distinct()]))
        chunk = F.struct("leg", integer_chunk_id("stop_sequence"))
        train_window = Ordering(["train"], ["leg", "stop_sequence"], chunk).fitted_to(
            calls
        )
        return cls(
            departures,
            materialize(arrivals),
            seated_links,
            edges,
            train_window,
            last_departure or 0,
        )

    def search(self, boarded: DataFrame) -> DataFrame:
        """Return all Pareto-optimal journeys to each ``node``, with their arrival ``time`` and ``nb_changes``."""
        pareto_front, results = [], []
        for nb_changes in count():
            arrivals = _get_earliest_times(
                filter_not_null(self._ride(boarded), "node"), "node", "arrives"
            )
            outgoing_edges = _shuffle_join(arrivals, self.changes, "node", "inner")
            candidates = _get_earliest_times(
                outgoing_edges, "next_node", "greatest(time + seconds, not_before)"
            )
            is_new = F.col("nb_changes") == nb_changes
            optimal = _filter_pareto_optimal(
                union_all(
                    [
                        *pareto_front,
                        candidates.withColumn("nb_changes", F.lit(nb_changes)),
                    ]
                )
            )
            optimal, nb_new = materialize_and_measure(optimal, F.count_if(is_new))
            pareto_front = [optimal]
            results = [*results, optimal.filter(is_new)]
            if not nb_new:
                return union_all(results)
            boarded = self._board(results[-1])

    def _board(self, frontier: DataFrame) -> DataFrame:
        """Match each departure to the latest-starting journey that can catch it, avoiding dominated boardings."""
        slots = f"explode(sequence(time div {_SLOT}, least(until - 1, {self.last_departure}) div {_SLOT}))"
        slotted = frontier.filter(F.col("time") <= self.last_departure).withColumn(
            "slot", F.expr(slots)
        )
        candidates = slotted.join(_disable_broadcast(self.departures), ["node", "slot"])
        return candidates.filter("departs >= time AND departs < until").select(
            "origin", "left_at", *_ON_TRAIN
        )

    def _ride(self, boarded: DataFrame) -> DataFrame:
        """Return every arrival reachable without alighting, with the latest ``left_at`` of the journeys on board."""
        # Arrival rows have a null left_at, so they sort before the boardings at the same call.
        window = self.along_train.then("left_at").per("origin")
        visited = []
        while True:
            arrivals = _shuffle_join(
                self.arrivals,
                boarded.select("origin", "train").distinct(),
                "train",
                "inner",
            )
            reached = window.scan(
                union_all([arrivals, boarded]), aboard=max_before(F.col("left_at"))
            )
            reached = (
                filter_not_null(reached, "call", "aboard")
                .drop("left_at")
                .withColumnRenamed("aboard", "left_at")
            )
            if visited:
                reached = reached.join(
                    _disable_broadcast(union_all(visited)),
                    ["origin", "call", "left_at"],
                    "left_anti",
                )
            reached, nb_continuing = materialize_and_measure(
                reached.drop(*_ON_TRAIN), F.count("runs_on")
            )
            visited.append(reached)
            if not nb_continuing:
                return union_all(visited)
            boarded = (
                reached.filter("runs_on")
                .join(_disable_broadcast(self.seated_links), "call")
                .select(boarded.columns)
            )


def _disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark broadcasts neither side.

    Spark estimates a stored table's size from its files. Node IDs and times compress so well that millions of
    rows can fall under the broadcast threshold, and would be collected and hashed again in every iteration.
    """
    return table.hint("merge")


def _shuffle_join(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    return join_lookup(rows, _disable_broadcast(table), keys, how)


def _get_earliest_times(journeys: DataFrame, node_col: str, time: str) -> DataFrame:
    return journeys.groupBy("origin", "left_at", F.col(node_col).alias("node")).agg(
        F.expr(f"min({time}) AS time")
    )


def _filter_pareto_optimal(journeys: DataFrame) -> DataFrame:
    """Drop dominated journeys and add ``until``, the arrival time of the next optimal journey at the node.

    Window partitions are bounded even at busy nodes: at most two rows per distinct departure time from the origin.
    """
    window = Window.partitionBy("origin", "node").orderBy(
        F.desc("left_at"), "time", "nb_changes"
    )
    valid_until = F.min("time").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return journeys.withColumn("until", F.coalesce(valid_until, F.lit(_NEVER))).filter(
        "time < until"
    )


def _assign_node_ids(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign ``call``, ``platform`` and ``station`` node IDs, and flag the first and last call of each trip."""
    indexed = materialize(calls.withColumn("call", F.monotonically_increasing_id() * 4))
    trip_window = trip_call_ordering(indexed)
    departs = F.col("departs")
    one = F.lit(1)
    validated = trip_window.scan(
        indexed, left=max_before(departs), done=sum_before(one), total=sum_of_group(one)
    )
    validated = validated.selectExpr(
        *indexed.drop("arrives").columns,
        "if(arrives < `left`, NULL, arrives) AS arrives",
        "done IS NULL AS is_first",
        "coalesce(done, 0) + 1 = total AS is_last",
    )
    rule_stops = rules.filter(_FOR_ANY_TRIP).select(
        F.explode(F.array("from_stop_id", "to_stop_id")).alias("stop_id")
    )
    platforms = indexed.groupBy("stop_id").agg((F.min("call") + 1).alias("platform"))
    platforms = platforms.join(_disable_broadcast(rule_stops), "stop_id", "left_semi")
    stations = indexed.groupBy("station_id").agg((F.min("call") + 3).alias("station"))
    joined = _shuffle_join(
        _shuffle_join(validated, platforms, "stop_id"), stations, "station_id"
    )
    return materialize(
        joined.withColumn("platform", F.coalesce("platform", F.col("station") - 1))
    )


def _assign_train_legs(calls: DataFrame, in_seat_transfers: DataFrame) -> DataFrame:
    """Chain trips linked by in-seat transfers into ``leg``s of one ``train``, so a single scan covers them.

    Where trains join or split, one branch is chosen and the others remain separate trains.
    """
    end_to_end = in_seat_transfers.filter("arrival.is_last AND departure.is_first")
    links = end_to_end.groupBy(F.col("departure.trip_id").alias("node")).agg(
        F.min("arrival.trip_id").alias("parent")
    )
    links = links.groupBy("parent").agg(F.min("node").alias("node"))
    trips = links.select(F.explode(F.array("node", "parent")).alias("node")).distinct()
    parents = materialize(trips.join(_disable_broadcast(links), "node", "left"))
    legs = find_roots(parents).selectExpr("node AS trip_id", "root", "depth")
    train_cols = {
        "train": F.coalesce("root", "trip_id"),
        "leg": F.coalesce("depth", F.lit(0)),
    }
    return (
        calls.join(_disable_broadcast(legs), "trip_id", "left")
        .withColumns(train_cols)
        .drop("root", "depth")
    )


def _build_cross_train_links(
    in_seat_transfers: DataFrame, calls: DataFrame
) -> DataFrame:
    """Map each arriving ``call`` to its in-seat continuations, excluding the next leg of the same train."""
    links = in_seat_transfers.selectExpr("arrival.call AS from_call", "departure.call")
    links = links.join(
        _disable_broadcast(_prefix_columns(calls, "from")), "from_call"
    ).join(_disable_broadcast(calls), "call")
    is_next_leg = F.expr(
        "from_is_last AND is_first AND from_train = train AND from_leg + 1 = leg"
    )
    return links.filter(~is_next_leg).selectExpr("from_call AS call", *_ON_TRAIN)


def _prefix_columns(rows: DataFrame, end: str) -> DataFrame:
    return rows.toDF(*(f"{end}_{column}" for column in rows.columns))


def _expand_stop_aliases(rows: DataFrame) -> DataFrame:
    """Emit one row per ``stop_id`` a rule can match (stop or station), with ``exact`` flagging the stop's own ID."""
    exploded = rows.withColumn(
        "name",
        F.explode(F.array_compact(F.array_distinct(F.array("stop_id", "station_id")))),
    )
    return exploded.withColumns(
        {"exact": F.expr("int(name <=> stop_id)"), "stop_id": F.col("name")}
    ).drop("name")


def _build_transfer_rules(transfers: DataFrame, transfer_seconds: int) -> DataFrame:
    transfer_type = F.col("transfer_type")
    default_seconds = F.when(transfer_type == TRANSFER_TIMED, 0).otherwise(
        transfer_seconds
    )
    clamped_seconds = F.least(
        F.greatest(F.coalesce("min_transfer_time", default_seconds), F.lit(0)),
        F.lit(_NEVER),
    )
    seconds = (
        F.when(transfer_type == TRANSFER_IMPOSSIBLE, _NEVER)
        .when(transfer_type == TRANSFER_STAY_SEATED, 0)
        .otherwise(clamped_seconds)
    )
    return transfers.withColumns(
        {
            "seconds": seconds,
            "is_change": ~transfer_type.eqNullSafe(TRANSFER_STAY_SEATED),
        }
    )


def _compute_platform_transfer_times(
    rules: DataFrame, calls: DataFrame, transfer_seconds: int
) -> DataFrame:
    """Compute the transfer time in ``seconds`` between platforms, ignoring trip-specific rules."""
    platforms = calls.selectExpr(
        "platform", "if(platform = station - 1, NULL, stop_id) AS stop_id", "station_id"
    )
    platforms = platforms.distinct()
    explicit_rules = rules.filter(_FOR_ANY_TRIP).withColumn("is_stated", F.lit(True))
    default_rules = platforms.selectExpr(
        "station_id AS from_stop_id", "station_id AS to_stop_id"
    ).distinct()
    pairs = union_all(
        [explicit_rules, default_rules.withColumn("seconds", F.lit(transfer_seconds))]
    )
    for end in _ENDS:
        pairs = _shuffle_join(
            pairs,
            _prefix_columns(_expand_stop_aliases(platforms), end),
            f"{end}_stop_id",
            "inner",
        )
    ranked = pairs.withColumn("exactness", F.expr("from_exact + to_exact"))
    return get_max_row_per_key(
        ranked, ["from_platform", "to_platform"], ["is_stated", "exactness", "seconds"]
    ).select("from_platform", "to_platform", "seconds")


def _match_trip_transfer_rules(rules: DataFrame, calls: DataFrame) -> DataFrame:
    """Match trip-specific rules to ``arrival`` and ``departure`` pairs, with ``allows`` flagging feasible ones."""
    calls = calls.withColumn(
        "whole", F.struct(*calls.drop("stop_id", "station_id").columns)
    )
    stop_calls = _expand_stop_aliases(calls).select(
        "trip_id", "stop_id", "exact", "whole"
    )
    pairs = rules.filter(
        "NOT is_change OR from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL"
    )
    for end, call_col, terminal_flag in zip(
        _ENDS, ("arrival", "departure"), ("is_last", "is_first")
    ):
        join_keys = [f"{end}_trip_id", f"{end}_stop_id"]
        terminal_calls = calls.filter(terminal_flag).selectExpr(
            "trip_id", "NULL", "0", "whole"
        )
        pairs = _shuffle_join(
            pairs,
            stop_calls.union(terminal_calls).toDF(*join_keys, f"{end}_exact", call_col),
            join_keys,
            "inner",
        )
    ranked = pairs.withColumn("exactness", F.expr("from_exact + to_exact"))
    return get_max_row_per_key(
        ranked, ["arrival", "departure"], ["exactness", "seconds", "is_change"]
    ).selectExpr(
        "arrival",
        "departure",
        "is_change",
        "departure.departs >= arrival.arrives + seconds AS allows",
    )


def _build_transfer_edges(
    calls: DataFrame, platform_transfers: DataFrame, trip_rules: DataFrame
) -> DataFrame:
    """Build edges from an arrival ``node`` to a ``next_node``, taking ``seconds`` and ending ``not_before`` a time.

    An arrival with a trip-specific override connects to a platform only after the last forbidden departure
    there. Earlier departures that are allowed each get their own edge.
    """
    platform_keys = ["from_platform", "to_platform"]
    trip_transfers = trip_rules.filter(
        "arrival.alights AND departure.boards"
    ).selectExpr(
        "arrival.call AS node",
        "arrival.platform AS from_platform",
        "arrival.arrives",
        "departure.call AS next_node",
        "departure.platform AS to_platform",
        "departure.departs",
        "allows",
    )
    overrides = _shuffle_join(trip_transfers, platform_transfers, platform_keys).filter(
        "allows != (departs >= arrives + seconds IS TRUE)"
    )
    forbidden = overrides.filter("NOT allows")
    last_forbidden = forbidden.groupBy("node", "to_platform").agg(
        (F.max("departs") + 1).alias("not_before")
    )
    arrivals = overrides.select("node", "from_platform", "arrives").distinct()
    arrival_edges = _shuffle_join(
        _shuffle_join(arrivals, platform_transfers, "from_platform", "inner"),
        last_forbidden,
        ["node", "to_platform"],
    )

    departures = calls.filter("boards").selectExpr(
        "platform AS to_platform",
        f"departs div {_SLOT} AS slot",
        "call AS next_node",
        "departs",
    )
    earlier_departures = (
        _shuffle_join(
            filter_not_null(arrival_edges, "not_before").selectExpr(
                "*",
                f"explode(sequence((arrives + seconds) div {_SLOT}, not_before div {_SLOT})) AS slot",
            ),
            departures,
            ["to_platform", "slot"],
            "inner",
        )
        .filter("departs >= arrives + seconds AND departs < not_before")
        .join(
            _disable_broadcast(forbidden.select("node", "next_node")),
            ["node", "next_node"],
            "left_anti",
        )
    )
    return union_all(
        [
            platform_transfers.toDF("node", "next_node", "seconds"),
            arrival_edges.selectExpr(
                "node", "to_platform AS next_node", "seconds", "not_before"
            ),
            *(
                df.selectExpr("node", "next_node", "0 AS seconds")
                for df in (earlier_departures, overrides.filter("allows"))
            ),
        ]
    ).filter(F.col("seconds") < _NEVER)
