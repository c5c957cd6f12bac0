"""Keyed pseudonyms: HMAC-SHA-256 made of built-in hash functions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64


def pseudonym(text: Column, secret: bytes) -> Column:
    """The HMAC-SHA-256 of a text's UTF-8 bytes under ``secret``, in lower-case hex; NULL stays NULL.

    Without the secret nobody can get from a text to its pseudonym or back.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK_BYTES else secret).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)
