"""Exact sums of unbounded integer amounts, as Spark column expressions.

On-chain amounts are 256-bit integers (up to 78 decimal digits) and balances can
grow past that, while a Spark decimal holds at most 38 digits. An amount is
therefore cut into signed limbs of base 10^``LIMB_DIGITS``. There are as many limbs
as the longest amount at hand needs (``Limbs.holding`` reads the amounts once, and no
other column), so there is no limit, and a ledger of small amounts carries two limbs
where 256-bit tokens carry five. A limb is parsed as a BIGINT (a cheap parse, with the
sign applied as a long multiply) and widened to ``decimal(38,0)`` only inside the sum.
Spark sums every limb natively, with partial aggregation before the shuffle, and the
carry between limbs is propagated once per group after the aggregation, just before
rendering the canonical digit string.

A limb is below 10^18, so its sum has room for 10^20 legs per key before it
could reach 38 digits; with ANSI mode on, an overflow raises rather than
producing a wrong total.

Negation multiplies by -1: unary minus on a 38-digit decimal rounds it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIMB_DIGITS = 18
LIMB = T.DecimalType(38, 0)

# An amount is one or more ASCII digits; a stored balance may carry a '-' sign.
# The anchors are those of the whole text: '$' would let a final newline pass.
DIGITS = r"\A[0-9]+\z"
SIGNED_DIGITS = r"\A-?[0-9]+\z"


# SQL text of the expressions below; each helper hands Spark one expression
# string, so building a plan costs one call per projection rather than one per
# operator.
_LIMB_SQL = "DECIMAL(38,0)"
_BASE_SQL = f"CAST('1{'0' * LIMB_DIGITS}' AS DECIMAL({LIMB_DIGITS + 1},0))"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def require_digits(text: Column, what: str = "amount", signed: bool = False) -> Column:
    """The text unchanged if it is NULL or a digit string; otherwise the job fails."""
    pattern = SIGNED_DIGITS if signed else DIGITS
    return F.when(text.isNull() | text.rlike(pattern), text).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed {what}: '"), text, F.lit("'"))))


def is_digits(text: Column, signed: bool = False) -> Column:
    return text.rlike(SIGNED_DIGITS if signed else DIGITS)


def _digits_sql(lows: Sequence[str], top: str) -> str:
    parts = [f"CAST({top} AS STRING)"] + [f"lpad(CAST({n} AS STRING), {LIMB_DIGITS}, '0')" for n in reversed(lows)]
    return f"regexp_replace(concat({', '.join(parts)}), '^0+(?=[0-9])', '')"


def _magnitude_of_negative(lows: Sequence[str], top: str) -> tuple[list[str], str]:
    """Limbs of -V for a carried V with a negative top, without another carry chain.

    With R the value of the low limbs, -V = (-top)*B^n when R = 0 and otherwise
    (-top - 1)*B^n + (B^n - R); the limbs of B^n - R are B - r at the lowest
    non-zero limb, 0 below it and B - 1 - r above it.
    """
    q = [_q(n) for n in lows]
    base = 10 ** LIMB_DIGITS
    out = []
    for i, r in enumerate(q):
        below_zero = " AND ".join(f"{x} = 0" for x in q[:i]) or "TRUE"
        out.append(f"(CASE WHEN {below_zero} THEN (CASE WHEN {r} = 0 THEN 0 ELSE {base} - {r} END) "
                   f"ELSE {base - 1} - {r} END)")
    all_zero = " AND ".join(f"{x} = 0" for x in q)
    neg_top = f"(CASE WHEN {all_zero} THEN {_q(top)} * -1 ELSE {_q(top)} * -1 - 1 END)"
    return out, neg_top


@dataclass(frozen=True)
class Limbs:
    """The limbs of some amounts: columns ``<prefix>0`` (the lowest) to ``<prefix><count - 1>``."""

    count: int

    @classmethod
    def holding(cls, *amounts: tuple[DataFrame, str]) -> Limbs:
        """Limbs for the longest digit string in the given columns, leading zeros aside.

        Lists of several numbers, such as token ids, are no amounts and don't count.
        """
        text = [rows.select(F.when(F.instr(c, " ") == 0, F.length(F.ltrim(F.col(c), F.lit("0")))).alias("digits"))
                .agg(F.max("digits").alias("digits")) for rows, c in amounts]
        return cls(max(2, -(-(reduce(DataFrame.union, text).agg(F.max("digits")).first()[0] or 0) // LIMB_DIGITS)))

    def wider(self) -> Limbs:
        """Limbs for the sums of these amounts, to be summed again."""
        return Limbs(self.count + 2)

    def names(self, prefix: str) -> list[str]:
        return [f"{prefix}{i}" for i in range(self.count)]

    def split(self, df: DataFrame, keep: Sequence[str], text: str, sign: str | None = None,
              prefix: str = "_l") -> DataFrame:
        """Project ``keep`` plus the limbs of column ``text`` (times column ``sign``).

        ``text`` must be validated: digits, optionally after a '-'. NULL text gives
        NULL limbs, which sums skip. Each limb is a BIGINT below 10^18 in magnitude.
        The padded text is projected first so that it is computed once per row.
        """
        t = _q(text)
        magnitude = f"(CASE WHEN startswith({t}, '-') THEN substr({t}, 2) ELSE {t} END)"
        most = LIMB_DIGITS * self.count
        short = f"ltrim('0', {magnitude})"
        padded = (f"CASE WHEN {magnitude} IS NULL OR length({magnitude}) <= {most} THEN lpad({magnitude}, {most}, '0') "
                  f"WHEN length({short}) <= {most} THEN lpad({short}, {most}, '0') "
                  f"ELSE raise_error(concat('an amount of ', length({short}), ' digits is longer than all that were there before')) END")
        factor = f"CASE WHEN startswith({t}, '-') THEN -1 ELSE 1 END"
        if sign:
            factor = f"({factor}) * {_q(sign)}"
        staged = df.select(*keep, F.expr(padded).alias("_pad"), F.expr(factor).alias("_factor"))
        limbs = [F.expr(f"CAST(substring(_pad, {most - LIMB_DIGITS * (i + 1) + 1}, {LIMB_DIGITS}) AS BIGINT)"
                        f" * _factor").alias(n) for i, n in enumerate(self.names(prefix))]
        return staged.select(*keep, *limbs)

    def sums(self, prefix: str = "_l", when: Column | None = None, out: str | None = None) -> list[Column]:
        """Aggregates summing each limb column as DECIMAL(38,0), optionally only where ``when`` holds."""
        names = self.names(prefix)
        target = self.names(out or prefix)
        cols = [F.col(n) if when is None else F.when(when, F.col(n)) for n in names]
        return [F.sum(c.cast(LIMB)).alias(t) for c, t in zip(cols, target)]

    def _carried(self, df: DataFrame, prefix: str) -> tuple[DataFrame, list[str], str]:
        """Add the carried form of the limb-sum columns ``prefix0..``.

        Every limb but the top lies in [0, base) and the top keeps the sign, so
        (top, lows from the most significant down) orders like the number. Each sum
        is split once into quotient and remainder by the base (``DIV`` and ``%``, the
        only decimal operations); the remainders and quotients are then carried in
        BIGINT arithmetic, one projection per limb. A quotient is bounded by the
        number of legs summed, so it fits a BIGINT (ANSI mode would raise otherwise).
        Returns the frame, the low limb names (least significant first) and the top
        name (a DECIMAL(38,0)).
        """
        names = self.names(prefix)
        limbs = len(names)
        keep = list(df.columns)
        split = []
        for i, n in enumerate(names[:-1]):
            total = f"CAST(coalesce({_q(n)}, 0) AS {_LIMB_SQL})"
            split += [F.expr(f"{total} DIV {_BASE_SQL}").alias(f"{prefix}_q{i}"),
                      F.expr(f"CAST({total} % {_BASE_SQL} AS BIGINT)").alias(f"{prefix}_m{i}")]
        df = df.select(*keep, *split, F.col(names[-1]).alias(f"{prefix}_t"))
        base = 10 ** LIMB_DIGITS
        lows: list[str] = []
        carry = "0"
        pending = [f"{prefix}_q{i}" for i in range(limbs - 1)] + [f"{prefix}_m{i}" for i in range(limbs - 1)]
        for i in range(limbs - 1):
            incoming = f"{_q(prefix + '_q' + str(i - 1))}" if i else "0"
            value = f"({_q(prefix + '_m' + str(i))} + {incoming} + {carry})"
            low, nxt = f"{prefix}_r{i}", f"{prefix}_c{i}"
            rest = [c for c in pending if c not in (f"{prefix}_m{i}", f"{prefix}_q{i - 1}")]
            df = df.select(*keep, *lows, *rest, f"{prefix}_t",
                           F.expr(f"pmod({value}, {base})").alias(low),
                           F.expr(f"({value} - pmod({value}, {base})) DIV {base}").alias(nxt))
            pending = rest
            lows.append(low)
            carry = _q(nxt)
        top = f"{prefix}_top"
        last_q = _q(f"{prefix}_q{limbs - 2}")
        df = df.select(*keep, *lows, F.expr(
            f"CAST(coalesce({_q(prefix + '_t')}, 0) AS {_LIMB_SQL}) + CAST({last_q} + {carry} AS {_LIMB_SQL})")
            .alias(top))
        return df, lows, top

    def render(self, df: DataFrame, prefix: str = "_l", out: str = "balance", keep_limbs: bool = False) -> DataFrame:
        """Add ``out``: canonical digit string of the limb columns ``prefix0..``.

        No leading zeros, '-' when negative, '0' for zero; all-NULL limbs (an empty
        sum) give '0'. The limb columns are dropped unless ``keep_limbs``.
        """
        names = self.names(prefix)
        original = [c for c in df.columns if keep_limbs or c not in names]
        staged, lows, top = self._carried(df, prefix)
        neg_lows, neg_top = _magnitude_of_negative(lows, top)
        text = (f"CASE WHEN {_q(top)} < 0 THEN concat('-', {_digits_sql(neg_lows, neg_top)}) "
                f"ELSE {_digits_sql([_q(n) for n in lows], _q(top))} END")
        return staged.select(*original, F.expr(text).alias(out))

    def add_sign(self, df: DataFrame, prefix: str = "_l", out: str = "_sign") -> DataFrame:
        """Add ``out``: -1, 0 or 1, the sign of the limb columns ``prefix0..`` (kept).

        Filtering on this column keeps a filter on the amount's sign away from the
        text rendering. Catalyst would still write such a filter out in terms of the limb
        sums, each carry within the next, which grows exponentially with the limbs. It
        leaves filters on a column alone that depends on the partition, so this one does.
        """
        original = list(df.columns)
        staged, lows, top = self._carried(df, prefix)
        any_low = " OR ".join(f"{_q(n)} <> 0" for n in lows)
        sign = f"CASE WHEN {_q(top)} < 0 THEN -1 WHEN {_q(top)} > 0 OR {any_low} THEN 1 ELSE 0 END"
        return staged.select(*original, F.expr(f"CASE WHEN spark_partition_id() >= 0 THEN {sign} END").alias(out))

    def subtract(self, df: DataFrame, a: str, b: str, out: str) -> DataFrame:
        """Add limb columns ``out`` = ``a`` - ``b`` (NULL counts as zero)."""
        zero = F.lit(0).cast(LIMB)
        return df.withColumns({o: F.coalesce(F.col(x), zero) - F.coalesce(F.col(y), zero)
                               for o, x, y in zip(self.names(out), self.names(a), self.names(b))})

    def total(self, df: DataFrame, keys: Sequence[str], value: str = "value", sign: str | None = "sign",
                  out: str = "balance") -> DataFrame:
        """One row per key with the exact sum of ``value`` (times ``sign``) as canonical text.

        ``value`` must already be validated (digits, optionally with a '-' sign).
        """
        return self.render(self.sum_by(df, keys, value, sign), out=out)

    def sum_by(self, df: DataFrame, keys: Sequence[str], value: str = "value", sign: str | None = "sign") -> DataFrame:
        """One row per key with the limb sums of ``value`` (times ``sign``)."""
        return self.split(df, keys, value, sign).groupBy(*keys).agg(*self.sums())


def canonical(text: Column) -> Column:
    """Canonical form of a validated signed digit string: '-007' -> '-7', '-0' -> '0'."""
    negative = text.startswith("-")
    magnitude = F.regexp_replace(F.regexp_replace(text, "^-", ""), r"^0+(?=[0-9])", "")
    return F.when(negative & (magnitude != "0"), F.concat(F.lit("-"), magnitude)).otherwise(magnitude)


def order_of(balance: Column) -> list[Column]:
    """Columns by which canonical balances of any length sort as numbers."""
    negative = balance.startswith("-")
    return [F.when(negative, -F.length(balance)).otherwise(F.length(balance)),
            F.when(negative, F.translate(balance, "0123456789", "9876543210")).otherwise(balance)]


def sign_of(balance: Column) -> Column:
    """-1, 0 or 1 for a canonical balance string."""
    return F.when(balance.startswith("-"), -1).when(balance == "0", 0).otherwise(1)
