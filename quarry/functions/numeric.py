"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The primes up to 61: a quick divisibility sieve before the exact test.
SMALL_PRIMES = [2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43, 47, 53, 59, 61]
# Miller-Rabin bases that make the test exact: 2, 7 and 61 for every n below
# 4,759,123,141, and the first twelve primes for every n below 3.18e23, which covers
# all 64-bit integers.
NARROW_BASES = [2, 7, 61]
WIDE_BASES = [2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37]
# floor(sqrt(2^63 - 1)): below it, a product of two residues fits in a signed long.
LONG_PRODUCT_LIMIT = 3_037_000_499


def fahrenheit_to_celsius(col: Column) -> Column:
    """(F - 32) / 1.8 in double precision; NULL stays NULL."""
    return (col.cast("double") - F.lit(32.0)) / F.lit(1.8)


def _mulmod_sql(a: str, b: str, wide: bool) -> str:
    """(a * b) mod n; residues below 2^63 multiply within decimal(38, 0) when ``wide``."""
    if wide:
        return f"CAST((CAST({a} AS DECIMAL(20,0)) * CAST({b} AS DECIMAL(20,0))) % CAST(n AS DECIMAL(20,0)) AS BIGINT)"
    return f"(({a}) * ({b})) % n"


def _pow_mod_sql(base: int, wide: bool, bits: int) -> str:
    """base^d mod n by binary exponentiation over the ``bits`` low bits of d."""
    return (
        f"aggregate(sequence(1, {bits}), "
        f"named_struct('r', CAST(1 AS BIGINT), 'b', CAST({base} AS BIGINT) % n, 'e', shiftright(n - 1, s)), "
        f"(p, j) -> named_struct("
        f"'r', IF(p.e % 2 = 1, {_mulmod_sql('p.r', 'p.b', wide)}, p.r), "
        f"'b', {_mulmod_sql('p.b', 'p.b', wide)}, "
        f"'e', shiftright(p.e, 1)), "
        f"p -> p.r)"
    )


def _strong_probable_prime_sql(base: int, wide: bool, bits: int) -> str:
    """One Miller-Rabin round for odd n: with n - 1 = d * 2^s, a^d is 1 or n - 1, or one
    of its first s - 1 squarings is n - 1."""
    return (
        f"aggregate(sequence(0, {bits}), "
        f"named_struct('x', {_pow_mod_sql(base, wide, bits)}, 'ok', false), "
        f"(acc, i) -> named_struct("
        f"'x', IF(i + 1 < s, {_mulmod_sql('acc.x', 'acc.x', wide)}, acc.x), "
        f"'ok', acc.ok OR (i < s AND acc.x = n - 1) OR (i = 0 AND acc.x = 1)), "
        f"acc -> acc.ok)"
    )


def _is_prime_sql(col_sql: str) -> str:
    small = ", ".join(str(p) for p in SMALL_PRIMES)
    sieve = " OR ".join(f"n % {p} = 0" for p in SMALL_PRIMES)
    narrow = " AND ".join(_strong_probable_prime_sql(b, False, 32) for b in NARROW_BASES)
    wide = " AND ".join(_strong_probable_prime_sql(b, True, 63) for b in WIDE_BASES)
    # n and s (the number of trailing zero bits of n - 1) are bound once per row as
    # lambda variables over one-element arrays.
    trailing_zeros = "length(regexp_extract(bin(n - 1), '(0*)$', 1))"
    return (
        f"transform(array(CAST({col_sql} AS BIGINT)), n -> CASE "
        f"WHEN n IS NULL THEN NULL WHEN n < 2 THEN false WHEN n IN ({small}) THEN true "
        f"WHEN {sieve} THEN false "
        f"ELSE transform(array({trailing_zeros}), s -> CASE "
        f"WHEN n < {LONG_PRODUCT_LIMIT} THEN {narrow} ELSE {wide} END)[0] "
        f"END)[0]"
    )


def is_prime(col: str) -> Column:
    """Exact primality of the 64-bit integer column named ``col``; below 2 is not prime,
    NULL stays NULL.

    Small primes are recognised directly and their multiples rejected; the remaining
    values get a deterministic Miller-Rabin test whose work grows with the number of
    bits, not with sqrt(n) as trial division does.  Values below ``LONG_PRODUCT_LIMIT``
    use long arithmetic and three bases; larger ones multiply in decimal(38, 0) with
    twelve bases.  The test is one SQL expression evaluated in the JVM.
    """
    return F.expr(_is_prime_sql(f"`{col}`"))
