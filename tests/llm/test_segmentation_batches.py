"""Sampled segmentations are the same whichever texts are searched together."""

import os

import numpy as np

import pytest

from dealloom.llm import segmentation
from dealloom.llm.lattice import PieceTable
from dealloom.llm.segmentation import Vocabulary, WordLattices, sample_segmentations


def test_samples_do_not_depend_on_the_other_texts():
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [b"a few words", b"", b"x" * 1200 + b"  end", b" ", "more words, café and a few others".encode()]
    seeds = np.arange(len(texts), dtype=np.uint64)
    together = sample_segmentations(texts, seeds, vocabulary, 2)
    for i, text in enumerate(texts):
        alone, = sample_segmentations([text], seeds[i:i + 1], vocabulary, 2)
        assert [ids.tolist() for ids, _, _ in alone] == [ids.tolist() for ids, _, _ in together[i]]
        assert all(vocabulary.decode(ids) == text for ids, _, _ in alone)
    assert sample_segmentations([], seeds[:0], vocabulary, 2) == []


@pytest.mark.parametrize("kept_edges, built", [(4_000_000, [3, 1, 0]), (30, [3, 1, 1]), (0, [3, 3, 3])])
def test_lattices_of_known_words_are_not_built_again(monkeypatch, kept_edges, built):
    monkeypatch.setattr(segmentation, "KEPT_EDGES", kept_edges)
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    graph, looked_up, spans = WordLattices(vocabulary), [], PieceTable.spans
    seeds = np.arange(2, dtype=np.uint64)
    for texts in ([b"one two", b"two six"], [b"one two", b"two seventeen"], [b"two seventeen", b"one"]):
        expected = sample_segmentations(texts, seeds, vocabulary, 2)
        looked_up.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(PieceTable, "spans", lambda table, codes: (
                looked_up.append(looked_up.pop() + len(codes)), spans(table, codes))[1])
            found = sample_segmentations(texts, seeds, vocabulary, 2, graph)
        for one, other in zip(found, expected):
            assert [ids.tolist() for ids, _, _ in one] == [ids.tolist() for ids, _, _ in other]
            np.testing.assert_allclose([each[1:] for each in one], [each[1:] for each in other])
    assert looked_up == built
