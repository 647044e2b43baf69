"""Cells of the packing curve are filled evenly by all documents. All texts are made up for the test."""

import random

import numpy as np

from kmpost.llm import curve_packing


def test_edges_divide_all_documents_evenly(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices("abcdefgh ", k=40)) for _ in range(8000)]
    edges = curve_packing.curve_edges(
        curve_packing.with_projections(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    places = curve_packing._projections(texts)
    for d in range(curve_packing.DIMENSIONS):
        below = np.searchsorted(np.sort(places[:, d]), edges[:, d]) / len(texts)
        assert np.abs(below - np.arange(1, 256) / 256).max() < 0.002
