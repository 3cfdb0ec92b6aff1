"""Builds small dBase III files for the reader's tests."""

import struct


def dbf_bytes(fields, rows, deleted=(), encoding="cp1252", truncate_to=None) -> bytes:
    """``fields`` as (name, kind, width, decimals); ``rows`` as tuples; None is written as blanks."""
    record_length = 1 + sum(f[2] for f in fields)
    header_length = 32 + 32 * len(fields) + 1
    out = bytearray(struct.pack("<BBBBIHH20x", 3, 120, 1, 1, len(rows), header_length, record_length))
    for name, kind, width, decimals in fields:
        out += struct.pack("<11sc4xBB14x", name.encode("ascii"), kind.encode("ascii"), width, decimals)
    out += b"\r"
    for i, row in enumerate(rows):
        out += b"*" if i in deleted else b" "
        for (name, kind, width, decimals), v in zip(fields, row):
            if v is None:
                out += b" " * width
            elif kind == "N":
                out += str(v).encode("ascii").rjust(width)
            elif kind == "L":
                out += (b"T" if v else b"F").ljust(width)
            else:
                out += str(v).encode(encoding).ljust(width)
    out += b"\x1a"
    data = bytes(out)
    return data[:truncate_to] if truncate_to is not None else data


def write(path, *args, **kwargs) -> str:
    with open(path, "wb") as f:
        f.write(dbf_bytes(*args, **kwargs))
    return path
