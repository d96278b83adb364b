"""Encoder for the coordinate-sorted index (CSI), used for random access to BGZF BED files.

The format divides a chromosome into hierarchical bins, each an eighth of its parent, and lists the
byte ranges to read for each bin. Each block is assigned to the smallest bin containing all its
positions, so the index can be built from block metadata without decompressing any data.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from methylmend.sources import bgzf

SUFFIX = ".csi"

# From the CSIv1 and tabix specifications: the magic number, and the flag for zero-based positions.
_MAGIC, _ZERO_BASED = b"CSI\1", 0x10000
# Chromosome, start and end column numbers, comment character, and number of header lines.
# Sites are indexed by start position only, since the end may be unknown.
_LAYOUT = 1, 2, 2, ord("#"), 1
_MIN_BIN_BITS, _DEPTH = 14, 6


class Block(NamedTuple):
    """The ``first`` and ``last`` genomic position and the byte range of a block of lines."""

    chr: str
    first: int
    last: int
    offset: int
    n_bytes: int


def encode(blocks: Sequence[Block]) -> bytes:
    """Encode the index for a file with one header line followed by ``blocks``, sorted by site."""
    position_bits = max((block.last for block in blocks), default=0).bit_length()
    bin_bits = max(_MIN_BIN_BITS, position_bits - 3 * _DEPTH)
    blocks_by_chr = {
        name: list(group) for name, group in groupby(blocks, attrgetter("chr"))
    }
    chr_names = "".join(f"{name}\0" for name in blocks_by_chr).encode()
    aux_data = struct.pack("<7i", _ZERO_BASED, *_LAYOUT, len(chr_names)) + chr_names
    header = _MAGIC + struct.pack("<3i", bin_bits, _DEPTH, len(aux_data)) + aux_data
    bins = (_encode_bins(chr_blocks, bin_bits) for chr_blocks in blocks_by_chr.values())
    content = b"".join([header, struct.pack("<i", len(blocks_by_chr)), *bins])
    return bgzf.compress(content) + bgzf.END_OF_FILE


def _encode_bins(blocks: Sequence[Block], bin_bits: int) -> bytes:
    """Encode one chromosome's bins.

    The low 16 bits of a virtual offset hold the position within the block, which is always 0 here.
    """
    blocks_by_bin = defaultdict(list)
    for block in blocks:
        blocks_by_bin[_find_smallest_bin(block, bin_bits)].append(block)
    parts = [struct.pack("<i", len(blocks_by_bin))]
    for (bin_id, bin_start), chunks in sorted(blocks_by_bin.items()):
        first_overlap = blocks[bisect_left(blocks, bin_start, key=attrgetter("last"))]
        parts.append(
            struct.pack("<IQi", bin_id, first_overlap.offset << 16, len(chunks))
        )
        parts += [
            struct.pack("<2Q", b.offset << 16, (b.offset + b.n_bytes) << 16)
            for b in chunks
        ]
    return b"".join(parts)


def _find_smallest_bin(block: Block, bin_bits: int) -> tuple[int, int]:
    """Return the ID and start position of the smallest bin containing ``block``.

    Bins are numbered level by level, starting from the root.
    """
    level = _DEPTH
    while block.first >> bin_bits != block.last >> bin_bits and level:
        level, bin_bits = level - 1, bin_bits + 3
    index_in_level = block.first >> bin_bits
    return (8**level - 1) // 7 + index_in_level, index_in_level << bin_bits
