"""Decryption with an SM2 private key (GB/T 32918.4), for files sealed for a collector.

A sealed text is ``04``, a curve point, a 32-byte check value and the enciphered
bytes. Hashing is OpenSSL's SM3; only one point multiplication per text is done
in Python.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

# The standard curve: prime, coefficient a, coefficient b.
P = 0xFFFFFFFEFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFF00000000FFFFFFFFFFFFFFFF
A = P - 3
B = 0x28E9FA9E9D9F5E344D5A9E4BCF6509A7F39789F515AB8F92DDBCBD414D940E93

_Point = tuple[int, int] | None


def _add(p: _Point, q: _Point) -> _Point:
    if p is None or q is None:
        return q if p is None else p
    if p[0] == q[0]:
        if (p[1] + q[1]) % P == 0:
            return None
        slope = (3 * p[0] * p[0] + A) * pow(2 * p[1], -1, P)
    else:
        slope = (q[1] - p[1]) * pow(q[0] - p[0], -1, P)
    x = (slope * slope - p[0] - q[0]) % P
    return x, (slope * (p[0] - x) - p[1]) % P


def multiply(k: int, point: _Point) -> _Point:
    """``k`` times a point of the curve."""
    total = None
    while k:
        if k & 1:
            total = _add(total, point)
        point = _add(point, point)
        k >>= 1
    return total


def key_stream(secret: bytes, length: int) -> bytes:
    """The first ``length`` bytes of SM3 over the secret and a counter from 1."""
    start, parts = hashlib.new("sm3", secret), []
    for counter in range(1, -(-length // 32) + 1):
        step = start.copy()
        step.update(counter.to_bytes(4, "big"))
        parts.append(step.digest())
    return b"".join(parts)[:length]


def decrypter(private_key: str) -> Callable[[bytes], bytes]:
    """A function that opens texts sealed for ``private_key`` (hex); bad ones raise ``ValueError``."""
    key = int(private_key, 16)

    def open_(sealed: bytes) -> bytes:
        if len(sealed) < 97 or sealed[0] != 4:
            raise ValueError("not a sealed text")
        x, y = int.from_bytes(sealed[1:33], "big"), int.from_bytes(sealed[33:65], "big")
        if (y * y - x * x * x - A * x - B) % P:
            raise ValueError("the point is not on the curve")
        shared = multiply(key, (x, y))
        if shared is None:
            raise ValueError("no shared point")
        left, right = (c.to_bytes(32, "big") for c in shared)
        cipher = sealed[97:]
        stream = key_stream(left + right, len(cipher))
        plain = (int.from_bytes(cipher, "big") ^ int.from_bytes(stream, "big")).to_bytes(len(cipher), "big")
        if hashlib.new("sm3", left + plain + right).digest() != sealed[65:97]:
            raise ValueError("the check value differs")
        return plain

    return open_
