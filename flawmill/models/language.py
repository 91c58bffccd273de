"""Language models that generate text from a grounded prompt."""

from __future__ import annotations

import pkgutil
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

# The system prompt, the question for each verdict, and the sampling parameters.
SYSTEM_MESSAGE = (
    "Answer as a security analyst. Rely on the catalog entries that precede the question, "
    "name the weakness IDs you use, and say so if they do not cover the code."
)
VULNERABLE_QUESTION = (
    "Which CWE weaknesses does this code have, and how could they be exploited?"
)
SAFE_QUESTION = "Why is this code safe?"
MAX_ANSWER_TOKENS = 1024
TEMPERATURE = 0.7

Chat = list[dict[str, str]]


class LanguageModel(ABC):
    """A chat model whose messages have a ``role`` and ``content``. Instances are serialized and sent to tasks."""

    def load(self) -> None:
        """Initialize the model in this task, for example by opening a client. An error here fails the job."""

    @abstractmethod
    def answer(
        self, chats: Sequence[Chat], max_tokens: int, temperature: float
    ) -> list[str | Exception]:
        """Return the response to each chat, or the exception if it failed."""


class ChatFunctionAdapter(LanguageModel):
    """Wraps a single-chat function, such as a hosted model call, with up to ``calls`` concurrent calls per task."""

    def __init__(
        self, function: Callable[[Chat, int, float], str], calls: int = 8
    ) -> None:
        self.function, self.calls = function, calls

    def answer(
        self, chats: Sequence[Chat], max_tokens: int, temperature: float
    ) -> list[str | Exception]:
        with ThreadPoolExecutor(self.calls) as pool:
            futures = [
                pool.submit(self.function, chat, max_tokens, temperature)
                for chat in chats
            ]
        return [future.exception() or future.result() for future in futures]


def import_language_model(name: str) -> LanguageModel:
    """Import a model by its ``module:attribute`` name, wrapping a plain function in :class:`ChatFunctionAdapter`."""
    resolved = pkgutil.resolve_name(name)
    return (
        resolved
        if isinstance(resolved, LanguageModel)
        else ChatFunctionAdapter(resolved)
    )
