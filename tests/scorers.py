"""Fake scorers for tests. All model responses are synthetic."""

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from reelgauge.errors import QuotaExceeded
from reelgauge.rubric import INTENSITY, UNEXPECTEDNESS
from reelgauge.scoring.calls import CallPolicy, Client, Scorer
from reelgauge.scoring.requests import Request

NO_WAIT_POLICY = CallPolicy(quota_wait=0, pause=0, save_every=None)


def answer_by_folder(request: Request) -> str | None:
    """Simulate the failure mode selected by the video's folder name, or return a valid response by default."""
    folder = request.uri.split("/")[-2]
    if folder == "refused" or (folder == "busy" and request.attempt < 3):
        raise QuotaExceeded("slow down")
    if folder == "broken":
        raise OSError("cannot decode")
    invalid_responses = {"silent": None, "chatty": "Sure! Here you go.", "listy": "[3]"}
    return invalid_responses.get(
        folder, json.dumps({UNEXPECTEDNESS: "4", INTENSITY: "2"})
    )


class FolderScorer(Scorer):
    def connect(self) -> Client:
        return answer_by_folder


@dataclass(frozen=True)
class RecordingScorer(Scorer):
    """Scorer that records each call as a JSON file in ``folder`` so tests can inspect requests sent by workers."""

    folder: Path
    answer: Callable[[Request], str | None] = answer_by_folder

    def connect(self) -> Client:
        self.folder.mkdir(exist_ok=True)
        return self._call

    def _call(self, request: Request) -> str | None:
        template = request.template
        record = {
            "uri": request.uri,
            "mime_type": request.mime_type,
            "attempt": request.attempt,
            "temperature": template.temperature,
            "top_p": template.top_p,
            "instructions": template.instructions,
            "time": time.time(),
        }
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(record))
        return self.answer(request)

    def calls(self) -> list[dict]:
        return sorted(
            (json.loads(file.read_text()) for file in self.folder.glob("*")),
            key=lambda call: call["time"],
        )

    def asked(self) -> list[str]:
        """Return the sorted video file names, one per recorded call."""
        return sorted(call["uri"].rpartition("/")[2] for call in self.calls())


class UnreachableScorer(Scorer):
    def connect(self) -> Client:
        raise ConnectionError("no route to the model")
