"""First-by, last-by and top-1 labels as hash-aggregatable keys.

Several reports carry labels "of the first report" or "of the last report" in a
window. Arrival order is not stable under parallel reading, so the order is
always stated on columns: by time then expressway, or by time, vehicle and
expressway. The fastest vehicle is the highest mean, least vid on a tie.

``min``/``max`` over a struct (or ``min_by`` with a struct ordering) is always
correct but plans as a sort-based aggregate. Every row of a group lies in one
window, so ``time - window_start`` is below the window length, and the keys
pack into numbers a plain ``min``/``max`` can hash-aggregate with map-side
partial aggregation:

* (time, xway): one long, for windows up to 2^31 s;
* (time, vid, xway): one long when vid and xway fit its bit fields, else an
  exact decimal(38,0) for that row; both minima are compared once per group;
* (highest mean, least vid): one decimal(38,0).

Beyond the stated bounds each falls back to struct ordering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .windows import MAX_PACKED_WINDOW_SECONDS

_XWAY_BIAS = 2**31  # shifts a signed 32-bit xway into [0, 2^32)
_XWAY_SPAN = 2**32


def can_pack(window_seconds: int) -> bool:
    return 0 < int(window_seconds) <= MAX_PACKED_WINDOW_SECONDS


def time_xway_key(time: str = "time", window_start: str = "window_start", xway: str = "xway") -> Column:
    """Order-preserving long for (time, xway) inside one window.

    Requires ``0 <= time - window_start < 2^31``; callers check the window
    length with :func:`can_pack`.
    """
    offset = F.col(time) - F.col(window_start)
    return offset * F.lit(_XWAY_SPAN) + (F.col(xway).cast("bigint") + F.lit(_XWAY_BIAS))


def key_xway(key: Column) -> Column:
    """The xway packed into a :func:`time_xway_key`."""
    return (F.pmod(key, F.lit(_XWAY_SPAN)) - F.lit(_XWAY_BIAS)).cast("int")


def key_time(key: Column, window_start: str = "window_start") -> Column:
    """The time packed into a :func:`time_xway_key`."""
    return F.col(window_start) + F.shiftright(key, 32)


def first_xway_agg(window_seconds: int, name: str = "first_key") -> Column:
    """Aggregate giving the key of the earliest report, ties to the least xway."""
    if can_pack(window_seconds):
        return F.min(time_xway_key()).alias(name)
    return F.min(F.struct("time", "xway")).alias(name)


def last_xway_agg(window_seconds: int, name: str = "last_key") -> Column:
    """Aggregate giving the key of the latest report, ties to the greatest xway."""
    if can_pack(window_seconds):
        return F.max(time_xway_key()).alias(name)
    return F.max(F.struct("time", "xway")).alias(name)


def decode_xway(window_seconds: int, name: str) -> Column:
    if can_pack(window_seconds):
        return key_xway(F.col(name))
    return F.col(f"{name}.xway")


# Packing (time - window_start, vid, xway) into one decimal(38,0): the 30
# decimal places below the time offset hold the shifted vid (below 2^64, 20
# digits) and the shifted xway (below 2^32, 10 digits); offsets below 10^7
# keep the key under 10^38.
_DEC = "DECIMAL(38,0)"
_VID_BIAS = 2**63
_TIME_SCALE = 10**30
_VID_SCALE = 10**10
MAX_DECIMAL_WINDOW_SECONDS = 10**7


def report_key(window_seconds: int) -> Column:
    """Order-preserving decimal for (time, vid, xway) inside one window."""
    return F.expr(
        f"CAST(time - window_start AS {_DEC}) * CAST({_TIME_SCALE} AS {_DEC})"
        f" + (CAST(vid AS {_DEC}) + CAST({_VID_BIAS} AS {_DEC})) * CAST({_VID_SCALE} AS {_DEC})"
        f" + CAST(CAST(xway AS BIGINT) + {_XWAY_BIAS} AS {_DEC})"
    )


class FirstReportLabel:
    """Least (time, vid, xway) of a group whose rows share one window, as
    hash-aggregatable keys.

    Exit-lane counts label each hour with the time and xway of the first
    report ordered by time, vehicle and expressway. Most rows pack into one
    long: the time offset in the window (enough bits for the window length),
    the vid and the xway in fixed bit fields (for hourly windows, vids within
    about +-1.7e10 and xways within +-32768). A row whose vid or xway does not
    fit those fields instead gets the decimal(38,0) key of :func:`report_key`;
    each key has its own ``min`` and the two candidates are compared once per
    group. Windows longer than 10^7 s fall back to a struct (sort-based).
    """

    XWAY_BITS = 16
    MIN_VID_BITS = 24

    def __init__(self, window_seconds: int, name: str = "first_report"):
        self.seconds = int(window_seconds)
        self.name = name
        self.time_bits = max(1, (self.seconds - 1).bit_length())
        self.vid_bits = 63 - self.time_bits - self.XWAY_BITS
        self.packs_long = self.vid_bits >= self.MIN_VID_BITS
        self.packs_decimal = 0 < self.seconds <= MAX_DECIMAL_WINDOW_SECONDS

    @property
    def _long(self) -> str:
        return f"{self.name}_long"

    @property
    def _dec(self) -> str:
        return f"{self.name}_dec"

    def _fits_long(self) -> str:
        vb, xb = self.vid_bits, self.XWAY_BITS
        return (
            f"(vid >= {-(2 ** (vb - 1))} AND vid < {2 ** (vb - 1)}"
            f" AND xway >= {-(2 ** (xb - 1))} AND xway < {2 ** (xb - 1)})"
        )

    def _long_key(self) -> Column:
        vb, xb = self.vid_bits, self.XWAY_BITS
        return F.expr(
            f"CASE WHEN {self._fits_long()} THEN"
            f" shiftleft(time - window_start, {vb + xb})"
            f" + shiftleft(vid + {2 ** (vb - 1)}, {xb})"
            f" + (CAST(xway AS BIGINT) + {2 ** (xb - 1)}) END"
        )

    def aggs(self) -> list[Column]:
        """Aggregates over report rows."""
        if not self.packs_decimal:
            return [F.min(F.struct("time", "vid", "xway")).alias(self.name)]
        out = [F.min(F.when(~F.expr(self._fits_long()), report_key(self.seconds))).alias(self._dec)]
        if self.packs_long:
            out.insert(0, F.min(self._long_key()).alias(self._long))
        else:
            out = [F.min(report_key(self.seconds)).alias(self._dec)]
        return out

    def merge_aggs(self) -> list[Column]:
        """Aggregates over rows that already carry this label's columns."""
        if not self.packs_decimal:
            return [F.min(self.name).alias(self.name)]
        cols = [self._long, self._dec] if self.packs_long else [self._dec]
        return [F.min(c).alias(c) for c in cols]

    def _candidates(self) -> tuple[Column, Column | None]:
        ws = F.col("window_start")
        d = F.col(self._dec)
        dec = F.struct(
            (ws + F.expr(f"CAST(`{self._dec}` div CAST({_TIME_SCALE} AS {_DEC}) AS BIGINT)")).alias("time"),
            # vid * 10^10 is exact in decimal; ``div`` yields a long, and the
            # quotient (the vid itself) fits one.
            F.expr(
                f"(`{self._dec}` % CAST({_TIME_SCALE} AS {_DEC}) - `{self._dec}` % CAST({_VID_SCALE} AS {_DEC})"
                f" - CAST({_VID_BIAS * _VID_SCALE} AS {_DEC})) div CAST({_VID_SCALE} AS {_DEC})"
            ).alias("vid"),
            F.expr(f"CAST(CAST(`{self._dec}` % CAST({_VID_SCALE} AS {_DEC}) AS BIGINT) - {_XWAY_BIAS} AS INT)").alias("xway"),
        )
        dec = F.when(d.isNotNull(), dec)
        if not self.packs_long:
            return dec, None
        vb, xb = self.vid_bits, self.XWAY_BITS
        k = F.col(self._long)
        lng = F.when(
            k.isNotNull(),
            F.struct(
                (ws + F.shiftright(k, vb + xb)).alias("time"),
                (F.shiftright(k, xb).bitwiseAND(F.lit(2**vb - 1)) - F.lit(2 ** (vb - 1))).alias("vid"),
                (k.bitwiseAND(F.lit(2**xb - 1)) - F.lit(2 ** (xb - 1))).cast("int").alias("xway"),
            ),
        )
        return dec, lng

    def _first(self) -> Column:
        if not self.packs_decimal:
            return F.col(self.name)
        dec, lng = self._candidates()
        if lng is None:
            return dec
        return F.when(dec.isNull(), lng).when(lng.isNull(), dec).otherwise(F.least(lng, dec))

    def time(self) -> Column:
        return self._first().getField("time")

    def xway(self) -> Column:
        return self._first().getField("xway")






# Top-1 by speed: (2^31 - avg_speed) then vid, packed as a decimal(38,0) so
# the least key is the highest mean with the least vid on a tie. A mean of
# int speeds lies in the int range, so the first part takes at most 10 digits
# and the shifted vid the 20 below it.
_SPEED_BIAS = 2**31
_SPEED_SCALE = 10**20


def fastest_key() -> Column:
    """Order-preserving decimal for (highest avg_speed, least vid)."""
    return F.expr(
        f"CAST({_SPEED_BIAS} - avg_speed AS {_DEC}) * CAST({_SPEED_SCALE} AS {_DEC})"
        f" + (CAST(vid AS {_DEC}) + CAST({_VID_BIAS} AS {_DEC}))"
    )


def fastest_vid(name: str) -> Column:
    return F.expr(f"CAST(`{name}` % CAST({_SPEED_SCALE} AS {_DEC}) - CAST({_VID_BIAS} AS {_DEC}) AS BIGINT)")


def fastest_speed(name: str) -> Column:
    return F.expr(f"{_SPEED_BIAS} - CAST(`{name}` div CAST({_SPEED_SCALE} AS {_DEC}) AS BIGINT)")
