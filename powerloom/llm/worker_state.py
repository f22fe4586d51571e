"""State of a Python worker process that outlives a task."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

HOLDER = "powerloom_worker_state"


def remembered(key: tuple, make: Callable[[], object]):
    """The value stored under `key` in this process, made on first use.

    The package's functions travel to the workers by value, each task with
    module variables of its own. What should last from task to task, such as
    an opened tokenizer, is therefore kept in a module that belongs to the
    process.
    """
    state = vars(sys.modules.setdefault(HOLDER, types.ModuleType(HOLDER))).setdefault("values", {})
    if key not in state:
        state[key] = make()
    return state[key]
