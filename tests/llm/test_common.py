"""What Python workers keep between tasks."""

from __future__ import annotations

from hourglass.llm import common


def test_workers_keep_what_is_in_use_and_forget_the_rest(monkeypatch):
    now, made = [1000.0], []
    monkeypatch.setattr(common, "_held", [])
    monkeypatch.setattr(common.time, "monotonic", lambda: now[0])

    def make(name):
        made.append(name)
        return [name]

    first = common.held(make, "a")
    common.held(make, "b")
    assert common.held(make, "a") is first and made == ["a", "b"]  # two in turn don't push each other out
    now[0] += common.IDLE_SECONDS - 1
    assert common.held(make, "a") is first
    now[0] += 2
    common.held(make, "c")
    assert [argument for _, argument, _ in common._held] == ["a", "c"]
    assert common.held(make, "b") == ["b"] and made == ["a", "b", "c", "b"]
