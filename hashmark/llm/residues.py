"""Exact integer matrix multiplication using float32 arithmetic and a residue number system.

Residues modulo a prime below 256 are small enough for float32 to sum about a thousand of their products exactly.
One fast matmul per prime gives the result modulo that prime, and the Chinese remainder theorem recovers the full result.
"""

from __future__ import annotations

import math

import numpy as np

# The largest primes below 256, limited so that their product fits in a signed 64-bit integer.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)

# With residues in [-125, 125], a sum of this many products stays below 2^24, the limit for exact integers in float32.
_TERMS_PER_CHUNK = 1024
_ROUNDING_MARGIN = 1 + 1e-9


def select_primes(bound: float) -> tuple[int, ...]:
    """Return the fewest primes whose residues uniquely represent every integer from ``-bound`` to ``bound``."""
    for count in range(1, len(PRIMES) + 1):
        if math.prod(PRIMES[:count]) > 2 * bound:
            return PRIMES[:count]
    raise OverflowError(
        f"inner products of up to {bound:.3g} do not fit 64-bit integers"
    )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` exactly for two int64 matrices."""
    max_norms = [
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    ]
    primes = select_primes(math.prod(max_norms) * _ROUNDING_MARGIN)
    # Garner's algorithm. The digits are centred on zero, so the mixed-radix sum is the signed result.
    acc_dtype = np.int32 if math.prod(primes) < 2**31 else np.int64
    total = _matmul_mod(left, right, primes[0]).astype(acc_dtype, copy=False)
    radix = primes[0]
    for prime in primes[1:]:
        delta = _centred_residues(_matmul_mod(left, right, prime) - total, prime)
        total += _centred_residues(delta * pow(radix, -1, prime), prime) * radix
        radix *= prime
    return total.astype(np.int64, copy=False)


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    products = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, left.shape[1], _TERMS_PER_CHUNK):
        a, b = (
            _centred_residues(
                matrix[:, start : start + _TERMS_PER_CHUNK], prime
            ).astype(np.float32)
            for matrix in (left, right)
        )
        products = _centred_residues(products + (a @ b.T).astype(np.int32), prime)
    return products


def _centred_residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Return the residues closest to zero. Avoids ``%`` because NumPy vectorises division by a constant but not modulo."""
    return values - (values + prime // 2) // prime * prime
