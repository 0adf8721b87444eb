"""Vectorised per-shard reducers for state that built-in aggregates cannot express. Times are in microseconds."""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DTYPES = {"string": object, "long": np.int64, "double": np.float64, "boolean": bool}


class StateReducer(Protocol):
    """Defines how a batch updates one shard's state. With timeouts, the state needs an ``expires`` column."""

    output_schema: str
    state_schema: str

    def reduce(self, rows: pd.DataFrame) -> pd.DataFrame:
        """Compact ``rows`` to the smallest equivalent set of rows with the same schema."""

    def advance(
        self, state_rows: pd.DataFrame, new_rows: pd.DataFrame | None, now: int
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Return the output rows and the updated state. ``new_rows`` is None on a timeout."""


def reduce_frames(
    reducer: StateReducer, frames: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Reduce ``frames`` to one, compacting whenever the buffered row count doubles. Yields nothing for empty input."""
    buffer: list[pd.DataFrame] = []
    for frame in filter(len, frames):
        buffer.append(frame)
        if sum(map(len, buffer)) > 2 * len(buffer[0]):
            buffer = [reducer.reduce(pd.concat(buffer, ignore_index=True))]
    if buffer:
        yield reducer.reduce(pd.concat(buffer, ignore_index=True))


def make_state_function(
    reducer: StateReducer,
    state_schema: StructType,
    timeout_conf: str,
    watermark_offset: int,
) -> Callable:
    """Wrap ``reducer`` for ``applyInPandasWithState``, setting any timeout to the earliest expiry in the state."""
    dtypes = {field.name: _DTYPES[field.dataType.typeName()] for field in state_schema}

    def update_state(shard, frames, state):
        if timeout_conf == GroupStateTimeout.EventTimeTimeout:
            now = 1000 * state.getCurrentWatermarkMs() - watermark_offset
        else:
            now = 1000 * state.getCurrentProcessingTimeMs()
        columns = state.getOption or [()] * len(dtypes)
        state_rows = pd.DataFrame(
            {
                name: np.array(values, dtypes[name])
                for name, values in zip(dtypes, columns)
            }
        )
        output, state_rows = reducer.advance(
            state_rows, next(reduce_frames(reducer, frames), None), now
        )
        if state_rows.empty:
            state.remove()
        else:
            state.update(tuple(state_rows[name].tolist() for name in dtypes))
            if timeout_conf == GroupStateTimeout.EventTimeTimeout:
                state.setTimeoutTimestamp(
                    (int(state_rows["expires"].min()) + watermark_offset) // 1000
                )
            elif timeout_conf == GroupStateTimeout.ProcessingTimeTimeout:
                state.setTimeoutDuration(
                    max((int(state_rows["expires"].min()) - now) // 1000, 1)
                )
        if len(output):
            yield output

    return update_state


@dataclass(frozen=True)
class SessionReducer:
    """Stores each account's latest session and emits the stored session when new rows extend it.

    A session ``expires`` one session gap after its last row. A single row also counts as a session.
    """

    output_schema = state_schema = (
        "account_id string, began bigint, expires bigint, amounts bigint, total double"
    )

    def reduce(self, rows: pd.DataFrame) -> pd.DataFrame:
        return self._merged(rows)[1]

    def advance(
        self, state_rows: pd.DataFrame, new_rows: pd.DataFrame | None, now: int
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        account_codes, sessions = self._merged(
            pd.concat([state_rows, new_rows], ignore_index=True)
        )
        # Codes are assigned in order of first appearance, so a stored account's code is its row position in the state.
        first_indices = np.searchsorted(account_codes, np.arange(len(state_rows)))
        is_extended = (
            sessions["amounts"].to_numpy()[first_indices]
            > state_rows["amounts"].to_numpy()
        )
        is_latest = np.diff(account_codes, append=-1) != 0
        return (
            state_rows[is_extended],
            sessions[is_latest & (sessions["expires"].to_numpy() >= now)],
        )

    def _merged(self, rows: pd.DataFrame) -> tuple[np.ndarray, pd.DataFrame]:
        account_codes = _factorize_keys(rows["account_id"])
        order = np.lexsort((rows["began"], account_codes))
        account_ids, start_times, expiry_times, counts, totals = (
            rows[name].to_numpy()[order]
            for name in ("account_id", "began", "expires", "amounts", "total")
        )
        account_codes = account_codes[order]
        # With start and expiry times each sorted, a new session starts wherever all earlier ones have expired.
        expiry_times = expiry_times[np.lexsort((expiry_times, account_codes))]
        start_indices = np.flatnonzero(
            np.append(
                True,
                (np.diff(account_codes) != 0) | (start_times[1:] > expiry_times[:-1]),
            )
        )
        sessions = {
            "account_id": account_ids[start_indices],
            "began": start_times[start_indices],
            "expires": np.maximum.reduceat(expiry_times, start_indices),
            "amounts": np.add.reduceat(counts, start_indices),
            "total": np.add.reduceat(totals, start_indices),
        }
        return account_codes[start_indices], pd.DataFrame(sessions)


@dataclass(frozen=True)
class EwmaReducer:
    """Stores each account's exponentially weighted mean and emits its previous value when the account has new rows.

    Each row represents ``amounts`` input rows. Rows so early in ``order`` that their weight underflows to zero
    are only counted, which bounds each task's output without changing the mean.
    """

    pull: float
    order: tuple[str, ...]

    output_schema = state_schema = (
        "account_id string, running_count bigint, running_mean double"
    )

    def reduce(self, rows: pd.DataFrame) -> pd.DataFrame:
        max_lag = (
            math.ceil(math.log(math.ulp(0.0), 1 - self.pull)) if self.pull < 1 else 1
        )
        rows = rows.sort_values(
            list(self.order), na_position="first", ignore_index=True
        )
        by_account = rows["amounts"].groupby(_factorize_keys(rows["account_id"]))
        lag = by_account.cumcount(ascending=False)
        return rows.assign(
            amounts=rows["amounts"].where(lag < max_lag, by_account.cumsum())
        )[lag <= max_lag]

    def advance(
        self, state_rows: pd.DataFrame, new_rows: pd.DataFrame | None, now: int
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        account_ids = np.append(state_rows["account_id"], new_rows["account_id"])
        account_codes = _factorize_keys(account_ids)
        new_row_codes = account_codes[len(state_rows) :]
        amounts = new_rows["amount"].to_numpy()
        first_indices = np.unique(account_codes, return_index=True)[1]
        new_row_counts = np.bincount(new_row_codes, minlength=len(first_indices))
        lag = new_rows.groupby(new_row_codes).cumcount(ascending=False).to_numpy()
        weighted_sums = np.bincount(
            new_row_codes,
            self.pull * (1 - self.pull) ** lag * amounts,
            len(first_indices),
        )
        baselines = {
            "account_id": account_ids[first_indices],
            "running_count": np.bincount(
                account_codes,
                np.append(state_rows["running_count"], new_rows["amounts"]),
            ).astype(int),
            # An account with no stored mean is initialised with its first amount.
            "running_mean": np.append(state_rows["running_mean"], amounts)[
                first_indices
            ]
            * (1 - self.pull) ** new_row_counts
            + weighted_sums,
        }
        return state_rows[new_row_counts[: len(state_rows)] > 0], pd.DataFrame(
            baselines
        )


@dataclass(frozen=True)
class UnmatchedSalesReducer:
    """Buffers ledger postings and unmatched sales until they expire, and emits the sales that expire unmatched.

    A posting ``expires`` at its event time plus ``within``. A ledger posting (``is_echo``) matches every sale
    with the same ``book`` key that precedes it by at most ``within``.
    """

    within: int

    output_schema = state_schema = (
        "transaction_id string, account_id string, source_system string, amount double, currency string, "
        "book string, is_echo boolean, expires bigint"
    )

    def reduce(self, rows: pd.DataFrame) -> pd.DataFrame:
        key_codes = _factorize_keys(rows["book"])
        is_ledger = rows["is_echo"].to_numpy()
        expiry_times = rows["expires"].to_numpy()
        order = np.lexsort((is_ledger, expiry_times, key_codes))
        ledger_positions = np.append(np.flatnonzero(is_ledger[order]), len(order) - 1)
        next_ledger_indices = order[
            ledger_positions[np.searchsorted(ledger_positions, np.arange(len(order)))]
        ]
        within_deadline = (
            expiry_times[next_ledger_indices] - expiry_times[order] <= self.within
        )
        is_matched = (
            is_ledger[next_ledger_indices]
            & (key_codes[next_ledger_indices] == key_codes[order])
            & within_deadline
        )
        return rows.iloc[order[is_ledger[order] | ~is_matched]]

    def advance(
        self, state_rows: pd.DataFrame, new_rows: pd.DataFrame | None, now: int
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        pending = self.reduce(
            pd.concat([state_rows, new_rows], ignore_index=True)[state_rows.columns]
        )
        is_expired = pending["expires"] < now
        return pending[is_expired & ~pending["is_echo"]], pending[~is_expired]


def _factorize_keys(keys) -> np.ndarray:
    """Encode ``keys`` as integer codes in order of first appearance. Null gets its own code."""
    return pd.factorize(np.asarray(keys), use_na_sentinel=False)[0]
