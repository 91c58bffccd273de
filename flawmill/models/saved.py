"""Load a user-supplied fine-tuned transformer from a model folder inside Spark tasks.

Only the folder path is serialized with the job. Two formats are supported:

* a Hugging Face sequence classifier as written by ``save_pretrained``, which needs ``torch`` and ``transformers``;
* an ONNX export, which needs ``onnxruntime`` and ``tokenizers``: see :class:`OnnxDetector`.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from flawmill.models.detector import Detector, loss_slope
from flawmill.models.subwords import MAX_TOKENS, TokenBatch, clamp_overlap
from flawmill.sources.files import clean_path, hadoop_path, list_names


def load_detector(
    spark: SparkSession, folder: str, max_tokens: int = MAX_TOKENS
) -> Detector:
    """Return a detector for the model saved in ``folder``.

    A local folder must be mounted at the same path on every executor. A remote one is copied to each executor once.
    """
    folder = clean_path(folder, "model folder")
    file_names = list_names(spark, folder)
    if not {"model.onnx", "config.json"} & set(file_names):
        raise FileNotFoundError(f"no saved model at {folder}")
    file_system, location = hadoop_path(spark, folder)
    location = file_system.makeQualified(location)
    is_local = file_system.getScheme() == "file"
    if not is_local:
        spark.sparkContext.addFile(location.toString(), recursive=True)
    detector_cls = OnnxDetector if "model.onnx" in file_names else TorchDetector
    return detector_cls(
        location.toUri().getPath() if is_local else location.getName(), max_tokens
    )


class SavedDetector(Detector):
    """Base class for saved models. ``folder`` is an absolute executor path or the name of a ``SparkFiles`` folder.

    Inputs are batched by length so that padding cannot affect results. The steps of an input's integration path are
    batched too. Each model call takes at most ``inputs_per_call`` inputs.
    """

    inputs_per_call = 10

    def __init__(self, folder: str, max_tokens: int = MAX_TOKENS) -> None:
        self.folder = Path(folder)
        self.max_tokens = max_tokens

    def load(self) -> None:
        self._read(
            self.folder
            if self.folder.is_absolute()
            else Path(SparkFiles.get(str(self.folder)))
        )
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.vocabulary = pa.array(
            map(self.tokenizer.id_to_token, range(len(self.token_vectors))), pa.string()
        )
        self._check_outputs()

    def tokenize(self, codes: Sequence[str]) -> TokenBatch:
        return TokenBatch.of([windows[0] for windows in self.windows(codes, 0)])

    def windows(self, codes: Sequence[str], overlap: int) -> list[list[Sequence[int]]]:
        return [
            [window.ids for window in self._encoded(code, overlap)] for code in codes
        ]

    def window_lines(
        self, codes: Sequence[str], overlap: int
    ) -> list[list[Sequence[int]]]:
        def get_line_numbers(code: str) -> list[np.ndarray]:
            ends = np.cumsum([len(line) + 1 for line in code.split("\n")])
            return [
                np.where(
                    window.special_tokens_mask,
                    0,
                    np.searchsorted(ends, [end for _, end in window.offsets]) + 1,
                )
                for window in self._encoded(code, overlap)
            ]

        return [get_line_numbers(code) for code in codes]

    def logits(self, batch: TokenBatch, scale: float = 1.0) -> np.ndarray:
        return np.stack(
            self._by_length(batch, lambda inputs: self._logits(scale * inputs))
        )

    def attention(self, batch: TokenBatch) -> np.ndarray:
        return np.concatenate(
            self._by_length(batch, lambda inputs: self._attention(inputs).mean(axis=1))
        )

    def loss_gradient(
        self, batch: TokenBatch, baseline: np.ndarray, alphas: Sequence[float]
    ) -> np.ndarray:
        def sum_gradients(
            inputs: np.ndarray, alpha_batch: Sequence[float]
        ) -> np.ndarray:
            interpolated = baseline + np.reshape(alpha_batch, (-1, 1, 1, 1)) * (
                inputs - baseline
            )
            logits, gradients = self._margin_gradients(np.concatenate(interpolated))
            return (
                (loss_slope(logits)[:, None, None] * gradients)
                .reshape(interpolated.shape)
                .sum(axis=0)
            )

        def average_gradients(inputs: np.ndarray) -> np.ndarray:
            alpha_batches = batched(alphas, self.inputs_per_call // len(inputs))
            return sum(
                sum_gradients(inputs, alpha_batch) for alpha_batch in alpha_batches
            ) / len(alphas)

        return np.concatenate(self._by_length(batch, average_gradients))

    def _encoded(self, code: str, overlap: int) -> list:
        encoding = self.tokenizer.encode(code, add_special_tokens=False)
        max_content_tokens = self.max_tokens - self.tokenizer.num_special_tokens_to_add(
            False
        )
        encoding.truncate(
            max_content_tokens, clamp_overlap(overlap, max_content_tokens)
        )
        return [
            self.tokenizer.post_process(window)
            for window in (encoding, *encoding.overflowing)
        ]

    def _by_length(
        self, batch: TokenBatch, compute: Callable[[np.ndarray], np.ndarray]
    ) -> list[np.ndarray]:
        """Apply ``compute`` to token embeddings batched by length, returning one result per script in input order."""
        scripts, results = batch.scripts(), {}
        for size in np.unique(batch.sizes):
            for indices in batched(
                np.flatnonzero(batch.sizes == size), self.inputs_per_call
            ):
                results.update(
                    zip(
                        indices,
                        compute(
                            self.token_vectors[np.stack([scripts[i] for i in indices])]
                        ),
                    )
                )
        return [results[i] for i in range(len(scripts))]

    def _check_outputs(self) -> None:
        """Fail fast on an unusable model or tokenizer, so it is not reported as a per-script error."""
        if self.tokenizer.get_vocab_size() > len(self.token_vectors):
            raise ValueError(
                f"the tokenizer of {self.folder} has more tokens than the model has vectors"
            )
        logits = self._logits(self.token_vectors[np.zeros((2, 3), int)])
        if (
            logits.ndim != 2
            or len(logits) != 2
            or not logits.size
            or not np.isfinite(logits).all()
        ):
            raise ValueError(
                f"the model of {self.folder} must give one row of finite logits per input"
            )

    @abstractmethod
    def _read(self, folder: Path) -> None:
        """Load the model, and set ``tokenizer`` and ``token_vectors``."""

    @abstractmethod
    def _logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return logits of shape [batch, classes] for token embeddings of shape [batch, tokens, dim]."""

    @abstractmethod
    def _attention(self, inputs: np.ndarray) -> np.ndarray:
        """Return the classification token's attention weights, with shape [batch, layers * heads, tokens]."""

    @abstractmethod
    def _margin_gradients(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Return the logits and the gradient of their ``margin`` with respect to the inputs."""


class OnnxDetector(SavedDetector):
    """A folder with ``tokenizer.json``, ``token_embeddings.npy`` and ``model.onnx``.

    The graph takes ``inputs_embeds`` [batch, tokens, width] and gives ``logits`` [batch, classes]. For attributions it
    must also give ``attention`` [batch, heads of all layers, tokens], as seen from the classifying position, and
    ``margin_gradient``, the gradient of the log-odds of class 1 with respect to the input.
    """

    def _read(self, folder: Path) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(folder / "model.onnx", options)
        self.token_vectors = np.asarray(
            np.load(folder / "token_embeddings.npy", mmap_mode="r")
        )
        self.tokenizer = Tokenizer.from_file(str(folder / "tokenizer.json"))

    def _logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._run(inputs, "logits")[0]

    def _attention(self, inputs: np.ndarray) -> np.ndarray:
        return self._run(inputs, "attention")[0]

    def _margin_gradients(self, inputs: np.ndarray) -> list[np.ndarray]:
        return self._run(inputs, "logits", "margin_gradient")

    def _run(self, inputs: np.ndarray, *output_names: str) -> list[np.ndarray]:
        results = self.session.run(
            output_names, {"inputs_embeds": inputs.astype(self.token_vectors.dtype)}
        )
        return [result.astype(float) for result in results]


class TorchDetector(SavedDetector):
    """A Hugging Face binary classifier that runs on the task's GPU when available."""

    def _read(self, folder: Path) -> None:
        try:
            import torch
            from transformers import AutoModelForSequenceClassification, AutoTokenizer
        except ImportError as error:
            raise ImportError(
                "this model needs torch and transformers on the executors"
            ) from error

        hf_tokenizer = AutoTokenizer.from_pretrained(folder)
        self.tokenizer = hf_tokenizer.backend_tokenizer
        self.mask_token, self.pad_token = (
            hf_tokenizer.mask_token,
            hf_tokenizer.pad_token,
        )
        model = AutoModelForSequenceClassification.from_pretrained(
            folder, attn_implementation="eager"
        )
        self.model = (
            model.eval()
            .requires_grad_(False)
            .to("cuda" if torch.cuda.is_available() else "cpu")
        )
        self.embeddings = self.model.get_input_embeddings().weight
        self.token_vectors = self.embeddings.float().cpu().numpy()

    def _logits(self, inputs: np.ndarray) -> np.ndarray:
        return _to_numpy(
            self.model(inputs_embeds=self.embeddings.new_tensor(inputs)).logits
        )

    def _attention(self, inputs: np.ndarray) -> np.ndarray:
        output = self.model(
            inputs_embeds=self.embeddings.new_tensor(inputs), output_attentions=True
        )
        return np.concatenate(
            [_to_numpy(layer[:, :, 0]) for layer in output.attentions], axis=1
        )

    def _margin_gradients(self, inputs: np.ndarray) -> list[np.ndarray]:
        input_tensor = self.embeddings.new_tensor(inputs, requires_grad=True)
        logits = self.model(inputs_embeds=input_tensor).logits
        (logits[:, 1] - logits[:, 0]).sum().backward()
        return [_to_numpy(logits), _to_numpy(input_tensor.grad)]


def _to_numpy(tensor) -> np.ndarray:
    return tensor.detach().cpu().double().numpy()
