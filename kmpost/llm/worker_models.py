"""One large model per Python worker.

Workers live on from task to task and from job to job. A model that remembers words (a lexicon, a tokenizer)
is kept for the next task of its kind and given up as soon as the worker turns to something else, so the
memory of consecutive jobs never adds up.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

Model = TypeVar("Model")
_held: dict[tuple, object] = {}


def worker_model(make: Callable[..., Model], *args: object) -> Model:
    """The worker's model ``make(*args)``, made anew if it holds another one."""
    if (make, args) not in _held:
        release_models()
        _held[make, args] = make(*args)
    return _held[make, args]


def release_models() -> None:
    """Gives up the worker's model; for jobs that need none."""
    _held.clear()
