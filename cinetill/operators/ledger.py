"""Account balance ledger, with one numbered entry per top-up or balance overwrite.

Late-arriving events are inserted between posted entries, and only subsequent entries are
recomputed. Balances are derived from running sums, so no account is replayed in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.functions.events import EVENT_ORDER, turn
from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize
from cinetill.plans.ordering import BlockWindow

ENTRY_COLUMNS = ("event_id", "customerid", "ts", "kind", "entry_no", "delta", "balance")


@dataclass(frozen=True)
class PostingResult:
    """New or changed ledger ``entries`` and the updated state of their ``accounts``."""

    entries: DataFrame
    accounts: DataFrame


def post_balance_events(
    new_events: DataFrame, accounts: DataFrame, ledger: DataFrame | None = None
) -> PostingResult:
    """Post ``select_balance_events`` output to ``accounts`` (``customerid, balance, event_count``).

    ``ledger`` must contain all entries from the earliest new event onward. Events for customers
    not in ``accounts`` are ignored. Balance adjustments made outside the ledger, such as
    checkouts, are preserved between the entry they followed and the next one.
    """
    events = new_events.withColumns(
        {
            "increase": F.expr("if(overwrite is null, increase, 0)"),
            "afterwards": F.lit(0),
        }
    )
    opening_states = accounts.selectExpr(
        "customerid", "event_count as settled", "balance as opening"
    )
    if ledger is not None:
        first_events = new_events.groupBy("customerid").agg(
            F.min(turn()).alias("first")
        )
        stale_entries = materialize(
            lookup_join(ledger, first_events, "customerid").filter(
                turn() > F.col("first")
            )
        )
        # Combine the current account state with the opening state of each entry to be recomputed.
        opening_states = opening_states.union(
            stale_entries.selectExpr("customerid", "entry_no - 1", "balance - delta")
        )
        events = events.unionByName(_entries_to_events(stale_entries, opening_states))
        earliest_state = F.min(F.struct("settled", "opening")).alias("start")
        opening_states = (
            opening_states.groupBy("customerid")
            .agg(earliest_state)
            .select("customerid", "start.*")
        )

    entries = materialize(
        _build_ledger_entries(lookup_join(events, opening_states, "customerid"))
    )
    updated_accounts = entries.groupBy("customerid").agg(
        F.expr("max_by(balance + afterwards, entry_no) as balance"),
        F.max("entry_no").alias("event_count"),
        F.max("ts").alias("last_ts"),
    )
    return PostingResult(entries.select(*ENTRY_COLUMNS), updated_accounts)


def _entries_to_events(entries: DataFrame, opening_states: DataFrame) -> DataFrame:
    next_states = opening_states.withColumnRenamed("settled", "entry_no")
    return entries.join(next_states, ["customerid", "entry_no"]).selectExpr(
        *EVENT_ORDER,
        "customerid",
        "if(kind = 'profile', balance, null) as overwrite",
        "if(kind = 'profile', 0, delta) as increase",
        "opening - balance as afterwards",
    )


def _build_ledger_entries(events: DataFrame) -> DataFrame:
    """Compute balances as a running sum from the opening balance, rebased at each overwrite."""
    window = BlockWindow(["customerid"], EVENT_ORDER)
    running_sum = F.col("moved")
    sums = {"earlier": F.lit(1), "moved": F.col("increase") + F.col("afterwards")}
    overwrite = F.col("overwrite")
    reset = F.when(
        overwrite.isNotNull(),
        F.struct(*EVENT_ORDER, (overwrite - running_sum).alias("base")),
    )
    windowed_events = window.preceding(
        window.preceding(window.cut(events), sums), maxima={"reset": reset}
    )
    balance_before = F.coalesce("reset.base", "opening") + running_sum
    balance_after = F.coalesce(overwrite, balance_before + F.col("increase"))
    entry_exprs = {
        "kind": F.expr("if(overwrite is null, 'top_up', 'profile')"),
        "entry_no": F.expr("settled + earlier + 1"),
        "delta": balance_after - balance_before,
        "balance": balance_after,
    }
    return windowed_events.withColumns(entry_exprs).select(*ENTRY_COLUMNS, "afterwards")
