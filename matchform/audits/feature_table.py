"""Feature table audits: dropped matches and the impact of late-arriving shots."""

from datetime import datetime

from pyspark.sql import DataFrame

from matchform.features import matches
from matchform.features.form import HISTORY_ORDER, team_history, with_history_order
from matchform.features.matches import (
    BOTH_TEAMS,
    HAS_SIDE,
    HAS_DATE_AND_TEAMS,
    team_timeline,
)
from matchform.features.table import IDENTITY_COLUMNS, build_features_from_matches
from matchform.functions.numbers import sum_terms, missing_to_zero
from matchform.functions.sql import call, literal, to_aliased_columns
from matchform.operators.running import running_totals
from matchform.vocabulary import FEATURES, FORM_WINDOW, HOME_SIDE, SIDES
from matchform.workspace import materialize


def dropped_matches(shots: DataFrame) -> DataFrame:
    """Return the matches in the shot log that have no feature row, with the drop reason and shot row count."""
    headers = materialize(
        matches.finalize_rollups(matches.roll_up_shots(shots)).select(
            *IDENTITY_COLUMNS, "shot_rows"
        ),
        "headers",
    )
    debuts = (
        with_history_order(
            headers.filter(HAS_DATE_AND_TEAMS).selectExpr(
                "match_id", "date", BOTH_TEAMS
            )
        )
        .groupBy("team")
        .agg(*to_aliased_columns({"debut": f"min({call('struct', HISTORY_ORDER)})"}))
        .groupBy("debut.match_id")
        .agg(
            *to_aliased_columns(
                {"home": "bool_or(NOT debut.is_away)", "away": "bool_or(debut.is_away)"}
            )
        )
    )
    reason = f"""
        CASE WHEN date IS NULL THEN 'no_date'
             WHEN NOT {HAS_DATE_AND_TEAMS} THEN 'no_team'
             WHEN home AND away THEN 'both_debut'
             WHEN home THEN 'home_debut'
             WHEN away THEN 'away_debut' END"""
    with_reason = headers.join(debuts, "match_id", "left").selectExpr(
        "match_id", f"{reason} AS reason", "shot_rows"
    )
    return with_reason.filter("reason IS NOT NULL")


def find_restated_features(
    shots: DataFrame, cutoff: datetime, tolerance: float = 1e-9
) -> DataFrame:
    """Return feature rows dated before `cutoff` that were added, removed or changed by shots received since."""
    flagged = shots.selectExpr("*", f"received_at < {literal(cutoff)} AS in_time")
    rollups = materialize(matches.roll_up_shots(flagged, by=["in_time"]), "roll-ups")

    def build_snapshot(alias: str, snapshot_rollups: DataFrame) -> DataFrame:
        # Later matches never affect earlier rows, so filter them out before computing the windows.
        features = build_features_from_matches(
            matches.valid_matches_from_rollups(snapshot_rollups).filter(
                f"date < {literal(cutoff)}"
            )
        )
        row_struct = f"struct(date, home_team, away_team, outcome, {call('array', FEATURES)} AS numbers)"
        return features.selectExpr("match_id", f"{row_struct} AS {alias}")

    old = build_snapshot("old", rollups.filter("in_time").drop("in_time"))
    new = build_snapshot(
        "new", materialize(matches.merge_rollups(rollups.drop("in_time")), "roll-ups")
    )
    diff_counts = [
        f"int(old.{c} <> new.{c})"
        for c in ("date", "home_team", "away_team", "outcome")
    ]
    changed_flags = f"zip_with(old.numbers, new.numbers, (was, now) -> was <> now AND abs(was - now) > {literal(tolerance)})"
    diff_counts.append(f"array_size(array_remove({changed_flags}, false))")
    compared = old.join(new, "match_id", "full").selectExpr(
        "match_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        f"{sum_terms(diff_counts)} AS changed_columns",
        "old.outcome AS old_outcome",
        "new.outcome AS new_outcome",
    )
    return compared.filter("changed_columns IS DISTINCT FROM 0")


def point_in_time_form(shots: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Compare each team's rolling mean xG with its point-in-time value, using only rows received before kick-off.

    Nearly all prior matches are complete by kick-off, so their totals are used directly. Only matches with
    late-arriving shots need an as-of lookup against cumulative xG by arrival time.
    """
    arrival_aggs = {"first_received": "min(received_at)"}
    arrival_aggs |= {
        f"last_{side}": f"max(received_at) FILTER (WHERE h_a = '{side}')"
        for side in SIDES
    }
    with_arrivals = matches.match_table(shots).join(
        shots.groupBy("match_id").agg(*to_aliased_columns(arrival_aggs)), "match_id"
    )
    complete_at = "coalesce(if(is_home, last_h, last_a), first_received) AS complete_at"
    history = team_history(
        team_timeline(
            materialize(with_arrivals, "matches"), [*arrival_aggs]
        ).selectExpr("*", complete_at),
        window,
    )

    def sum_xg(array_expr: str) -> str:
        return f"aggregate({array_expr}, 0D, (total, played) -> total + played.xg)"

    match_struct = "struct(match_id, is_home, xg, first_received, complete_at)"
    windows = history.with_columns(
        {"earlier": f"collect_list({match_struct}) {history.preceding(window)}"},
        {"known": "filter(earlier, played -> played.first_received < date)"},
    ).selectExpr(
        "match_id",
        "is_home",
        "team",
        "date",
        "bigint(size(earlier)) AS window_matches",
        "bigint(size(known)) AS known_matches",
        f"try_divide({sum_xg('earlier')}, size(earlier)) AS roll_xg",
        f"{sum_xg('filter(known, played -> played.complete_at < date)')} AS complete_xg",
        "filter(known, played -> played.complete_at >= date) AS incomplete",
    )
    windows = materialize(windows, "windows")
    return (
        windows.join(
            _xg_of_incomplete_matches(windows, shots), ["match_id", "is_home"], "left"
        )
        .selectExpr(
            "*",
            "try_divide(complete_xg + coalesce(incomplete_xg, 0), known_matches) AS known_roll_xg",
        )
        .drop("date", "complete_xg", "incomplete", "incomplete_xg")
    )


def _xg_of_incomplete_matches(windows: DataFrame, shots: DataFrame) -> DataFrame:
    """For each timeline row, sum the xG received before its kick-off from its incomplete prior matches."""
    incomplete_matches = windows.selectExpr(
        "struct(match_id, is_home) AS asker", "date", "inline(incomplete)"
    )
    lookups = incomplete_matches.selectExpr(
        "match_id", "is_home", "date AS time", "0D AS xg", "asker"
    )
    shot_events = shots.filter(f"match_id IS NOT NULL AND {HAS_SIDE}").selectExpr(
        "match_id", f"h_a = '{HOME_SIDE}'", "received_at", missing_to_zero("xg"), "NULL"
    )
    # Lookup rows sort first on timestamp ties, so they only include shots received strictly earlier.
    order_by = ["time", "asker IS NULL"]
    totals = running_totals(
        lookups.union(shot_events), ["match_id", "is_home"], order_by, {"xg": "xg"}
    )
    as_of_xg = totals.filter("asker IS NOT NULL").select("asker.*", "xg")
    return as_of_xg.groupBy("match_id", "is_home").agg(
        *to_aliased_columns({"incomplete_xg": "sum(xg)"})
    )
