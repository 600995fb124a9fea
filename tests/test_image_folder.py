"""Dataset folders: listing, decoded sizes, labels, and detectors that see pixels."""

import random
import struct
import zlib

import numpy as np
import pytest
from tidemark.plans import vision


def _png(image):
    """A PNG of grey (2 axes) or RGB (3 axes) values."""
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    h, w = image.shape[:2]
    rows = np.concatenate([np.zeros((h, 1), np.uint8), image.reshape(h, -1)], axis=1).tobytes()
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2 if image.ndim == 3 else 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b""))


@pytest.fixture
def folder(tmp_path):
    """Two datasets with odd names and some damaged files, made up for the test."""
    grey = np.zeros((6, 9), np.uint8)
    grey[1:3, 2:5] = grey[4, 8] = 255
    colour = np.full((3, 4, 3), 255, np.uint8)
    colour[:, :, 1] = 7
    files = {"a b/train/images/one+1%20.PNG": _png(grey), "a b/train/images/two.jpg": _png(colour), "a b/val/images/é#.tif": _png(grey[:3]),
             "a b/train/images/cut.png": _png(grey)[:50], "a b/train/images/text.jpeg": b"no image", "a b/train/images/empty.png": b"",
             "a b/train/images/README.txt": b"notes", "x/train/images/one.png": _png(grey),
             "a b/train/labels/one+1%20.txt": b"0 .5 .5 .1 .1\r\n\n1 2", "a b/train/labels/two.txt": b"", "x/train/labels/other.txt": b"0 0 0 0 0\n"}
    for name, data in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    return str(tmp_path)


def test_every_image_file_has_a_row(spark, folder):
    rows = {r.image_path: tuple(r)[1:] for r in vision.scan_dataset_folder(spark, folder).collect()}
    assert rows == {
        "a b/train/images/one+1%20.PNG": ("a b", "train", 6, 9, "a b/train/labels/one+1%20.txt", 3),
        "a b/train/images/two.jpg": ("a b", "train", 3, 4, "a b/train/labels/two.txt", 0),
        "a b/val/images/é#.tif": ("a b", "val", 3, 9, None, None),
        "a b/train/images/cut.png": ("a b", "train", None, None, None, None),
        "a b/train/images/text.jpeg": ("a b", "train", None, None, None, None),
        "a b/train/images/empty.png": ("a b", "train", None, None, None, None),
        "x/train/images/one.png": ("x", "train", 6, 9, None, None)}


def _flood(white):
    todo, boxes = set(zip(*map(np.ndarray.tolist, np.nonzero(white)))), []
    while todo:
        group, open_ = set(), [todo.pop()]
        while open_:
            y, x = open_.pop()
            group.add((y, x))
            for n in ((y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)):
                if n in todo:
                    todo.remove(n)
                    open_.append(n)
        ys, xs = zip(*group)
        boxes.append((min(xs), min(ys), max(xs) + 1, max(ys) + 1))
    return sorted(boxes)
