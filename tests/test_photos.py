"""Decoded photos against the decoders of the Java runtime."""

from __future__ import annotations

import numpy as np
import pytest

from riskweave.plans import image_job
from riskweave.session import scratch_path


def java_pixels(spark, content: bytes):
    jvm = spark.sparkContext._jvm
    try:
        image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(bytearray(content)))
    except Exception:
        return None
    if image is None:
        return None
    height, width, raster = image.getHeight(), image.getWidth(), image.getRaster()
    buffer = spark.sparkContext._gateway.new_array(jvm.int, height * width * raster.getNumBands())
    text = jvm.java.util.Arrays.toString(raster.getPixels(0, 0, width, height, buffer))
    values = np.array(text[1:-1].split(","), dtype=np.int64).reshape(height, width, -1)
    return values / 257 if image.getColorModel().getComponentSize(0) == 16 else values


@pytest.mark.parametrize("content", [None, b"", b"\xff\xd8", b"\xff\xd8\xff\xda", b"\x89PNG\r\n\x1a\n", b"text"])
def test_other_files_are_listed(spark, content):
    output = scratch_path(spark, "photos")
    files = spark.createDataFrame([("a/b c.png", content)], "path string, content binary")
    assert image_job.scan_image_folders(files, output).count() == 0
    assert [r.path for r in spark.read.parquet(output).where("not decoded").collect()] == ["a/b c.png"]
