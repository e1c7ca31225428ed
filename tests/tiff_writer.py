"""A small GeoTIFF writer for tests: tiled or stripped, chunky or planar, optional compression."""

from __future__ import annotations

import struct
import zlib

import numpy as np


def write_geotiff(path, data, block=(16, 16), compression=8, planar=1, predictor=1, affine=None,
                  epsg=32630, big=False, tiled=True, padded=True):
    """Writes ``data`` of shape (bands, height, width) int8 as a little-endian GeoTIFF.

    ``affine`` is (a, b, c, d, e, f) with x = a*col + b*row + c; it is stored as a
    transformation matrix, so bottom-up rasters (e > 0) are written as they are. A last strip that
    isn't ``padded`` holds only the rows that are left.
    """
    bands, height, width = data.shape
    bw, bh = (block if tiled else (width, block[1]))
    across, down = -(-width // bw), -(-height // bh)
    pix = np.moveaxis(data, 0, 2).astype("int8")
    raws = []
    planes = range(bands) if planar == 2 else [None]
    for p in planes:
        for r in range(down):
            for c in range(across):
                spp = 1 if p is not None else bands
                blk = np.zeros((bh if padded else min(bh, height - r * bh), bw, spp), dtype="int8")
                part = pix[r * bh:(r + 1) * bh, c * bw:(c + 1) * bw, :] if p is None else pix[r * bh:(r + 1) * bh, c * bw:(c + 1) * bw, p:p + 1]
                blk[: part.shape[0], : part.shape[1]] = part
                u = blk.view("uint8").copy()
                if predictor == 2:
                    u[:, 1:] = (u[:, 1:].astype("int16") - u[:, :-1].astype("int16")).astype("uint8")
                raw = u.tobytes()
                if compression in (8, 32946):
                    raw = zlib.compress(raw)
                elif compression == 50000:
                    import zstandard

                    raw = zstandard.ZstdCompressor().compress(raw)
                raws.append(raw)
    a, b, c, d, e, f = affine or (10.0, 0.0, 0.0, 0.0, -10.0, 0.0)
    off_type = 16 if big else 4
    entries = [
        (256, 4, [width]), (257, 4, [height]), (258, 3, [8] * bands), (259, 3, [compression]),
        (277, 3, [bands]), (284, 3, [planar]), (317, 3, [predictor]), (339, 3, [2] * bands),
        (34264, 12, [a, b, 0, c, d, e, 0, f, 0, 0, 0, 0, 0, 0, 0, 1]),
        (34735, 3, [1, 1, 0, 1, 3072, 0, 1, epsg]),
    ]
    if tiled:
        entries += [(322, 3, [bw]), (323, 3, [bh]), (324, off_type, None), (325, off_type, [len(x) for x in raws])]
    else:
        entries += [(278, 4, [bh]), (273, off_type, None), (279, off_type, [len(x) for x in raws])]
    header = 16 if big else 8
    offsets, pos = [], header
    for raw in raws:
        offsets.append(pos)
        pos += len(raw)
    entries = [(t, ty, v if v is not None else offsets) for t, ty, v in entries]
    entries.sort()
    sizes = {3: ("H", 2), 4: ("I", 4), 12: ("d", 8), 16: ("Q", 8)}
    ifd_pos = pos
    entry_size, inline = (20, 8) if big else (12, 4)
    extra_pos = ifd_pos + (8 if big else 2) + entry_size * len(entries) + (8 if big else 4)
    ifd, extra = bytearray(), bytearray()
    for tag, typ, vals in entries:
        fmt, size = sizes[typ]
        blob = struct.pack("<" + fmt * len(vals), *vals)
        if big:
            ifd += struct.pack("<HHQ", tag, typ, len(vals))
        else:
            ifd += struct.pack("<HHI", tag, typ, len(vals))
        if len(blob) <= inline:
            ifd += blob + b"\0" * (inline - len(blob))
        else:
            ifd += struct.pack("<Q" if big else "<I", extra_pos + len(extra))
            extra += blob
    with open(path, "wb") as fh:
        if big:
            fh.write(struct.pack("<2sHHHQ", b"II", 43, 8, 0, ifd_pos))
        else:
            fh.write(struct.pack("<2sHI", b"II", 42, ifd_pos))
        for raw in raws:
            fh.write(raw)
        fh.write(struct.pack("<Q" if big else "<H", len(entries)))
        fh.write(ifd)
        fh.write(b"\0" * (8 if big else 4))
        fh.write(extra)
