"""Tests for loading a saved model directory, using a real tokenizer and a fake ONNX session."""

import numpy as np
import onnxruntime
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from flawmill.models.saved import OnnxDetector, load_detector
from flawmill.models.subwords import TokenBatch

WORDS = ["<unk>", "<s>", "eval", "a"]


class SummingSession:
    """Fake ONNX session that sums the token embeddings to produce three logits."""

    def __init__(self, *_):
        self.batch_sizes = []

    def run(self, output_names, input_feed):
        self.batch_sizes.append(len(input_feed["inputs_embeds"]))
        return [input_feed["inputs_embeds"].sum(axis=1)]


@pytest.fixture
def saved(spark, tmp_path, monkeypatch):
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate(WORDS)}, "<unk>"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        single="<s> $A", special_tokens=[("<s>", 1)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    np.save(tmp_path / "token_embeddings.npy", np.eye(4, 3, -1))
    (tmp_path / "model.onnx").touch()
    monkeypatch.setattr(onnxruntime, "InferenceSession", SummingSession)
    return load_detector(spark, str(tmp_path), max_tokens=3)


def test_all_windows_are_scored_and_batched_by_length(saved):
    assert isinstance(saved, OnnxDetector)
    saved.load()
    [windows], [line_numbers] = saved.windows(
        ["a a\n\na eval\neval"], 0
    ), saved.window_lines(["a a\n\na eval\neval"], 0)
    assert windows == [[1, 3, 3], [1, 3, 2], [1, 2]]
    assert [list(window) for window in line_numbers] == [[0, 1, 1], [0, 3, 3], [0, 4]]
    assert saved.logits(TokenBatch.of(windows)).tolist() == [
        [1, 0, 2],
        [1, 1, 1],
        [1, 1, 0],
    ]
    assert sorted(saved.session.batch_sizes[1:]) == [1, 2]


def test_load_rejects_invalid_logits_and_vocabulary_size_mismatch(
    saved, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="one row of finite logits"
    ):
        patch.setattr(
            SummingSession,
            "run",
            lambda self, output_names, input_feed: [input_feed["inputs_embeds"]],
        )
        saved.load()
    np.save(tmp_path / "token_embeddings.npy", np.eye(3))
    with pytest.raises(ValueError, match="more tokens"):
        saved.load()
