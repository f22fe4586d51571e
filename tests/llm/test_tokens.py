"""Token counts, files and chunk encoding against the tokenizers library on the same texts."""

import os
import zlib

import numpy as np
import pytest

from powerloom.llm import  token_records


def test_damaged_records_are_found():
    record = bytearray(token_records.frame(7, b"\x01\x00\x02\x00", 2) + b"\n")
    assert token_records.parse(bytes(record), 0)[1].tolist() == [1, 2]
    record[22] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_records.parse(bytes(record), 0)
