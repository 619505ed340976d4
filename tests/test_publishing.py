"""Tests that publishing is atomic and that failed or concurrent runs leave existing output intact."""

import pytest

from formloom.errors import RegistryError
from formloom.storage import Folder


def publish(folder, text, **options):
    with folder.publish("output", **options) as staging:
        (staging / "file").write_text(text)


def test_restores_previous_output_when_move_fails(folder, monkeypatch):
    publish(folder, "first")

    def failing_claim(self, target):
        raise RegistryError("could not move")

    monkeypatch.setattr(Folder, "_claim", failing_claim)
    with pytest.raises(RegistryError):
        publish(folder, "second")
    assert (folder / "output" / "file").read_text() == "first"


def test_fails_when_concurrent_run_publishes_just_before_rename(folder, monkeypatch):
    original_rename = Folder._rename

    def rename_after_concurrent_publish(self, target):
        monkeypatch.undo()
        publish(folder, "rival", replace=False)
        original_rename(self, target)

    monkeypatch.setattr(Folder, "_rename", rename_after_concurrent_publish)
    with pytest.raises(RegistryError, match="another run"):
        publish(folder, "late", replace=False)
    assert (folder / "output").children() == ["file"]
    assert (folder / "output" / "file").read_text() == "rival"
