"""Tests for the HTTP model clients using a stubbed service. All URLs, tokens and responses are fake."""

import io
import json
from urllib.error import HTTPError, URLError

import pytest

from reelgauge.errors import QuotaExceeded, ScorerSetupError
from reelgauge.scoring.hosted import ChatCompletionsModel, GenerateContentModel
from reelgauge.scoring.requests import Prompt, Request, RequestTemplate

URL = "https://model.invalid/v1"
TEMPLATE = RequestTemplate(
    (Prompt("Answer in JSON."), Prompt("How odd?", "oddness", ("A note.",))), 0.2, 0.8
)
REQUEST = Request("store://a b/1.mp4", "video/mp4", TEMPLATE)
TEXTS = ["Answer in JSON.", "How odd?", "A note."]
SCHEMA = {
    "type": "object",
    "properties": {"oddness": {"type": "string"}},
    "required": ["oddness"],
}


class StubService:
    """Returns a fixed response or raises a fixed HTTP error, and records the last request."""

    def __init__(self, response: dict | int):
        self.reply = response
        self.call = None

    def __call__(self, http_request, timeout: float) -> io.StringIO:
        self.call = http_request
        if isinstance(self.reply, int):
            raise HTTPError(
                http_request.full_url, self.reply, "made-up failure", {}, None
            )
        return io.StringIO(json.dumps(self.reply))


def test_generate_content_format():
    service = StubService(
        {
            "candidates": [
                {"content": {"parts": [{"text": '{"oddness":'}, {"text": '"4"}'}]}}
            ]
        }
    )
    assert (
        GenerateContentModel(URL, open_url=service).connect()(REQUEST)
        == '{"oddness":"4"}'
    )
    video_part = {"fileData": {"fileUri": REQUEST.uri, "mimeType": "video/mp4"}}
    assert json.loads(service.call.data) == {
        "contents": [
            {"role": "user", "parts": [video_part, *({"text": text} for text in TEXTS)]}
        ],
        "generationConfig": {
            "temperature": 0.2,
            "topP": 0.8,
            "seed": 42,
            "maxOutputTokens": 8000,
            "responseMimeType": "application/json",
            "responseSchema": SCHEMA,
        },
    }


def test_chat_completions_format():
    service = StubService({"choices": [{"message": {"content": "{}"}}]})
    assert (
        ChatCompletionsModel(URL, "viewer", open_url=service).connect()(REQUEST) == "{}"
    )
    body = json.loads(service.call.data)
    video_part, *text_parts = body["messages"][0]["content"]
    assert (video_part["video_url"]["url"], [part["text"] for part in text_parts]) == (
        REQUEST.uri,
        TEXTS,
    )
    assert (body["model"], body["temperature"], body["top_p"]) == ("viewer", 0.2, 0.8)
    assert body["response_format"]["json_schema"]["schema"] == SCHEMA


@pytest.mark.parametrize(
    "reply",
    [{"candidates": [{"finishReason": "SAFETY"}]}, {"promptFeedback": "SAFETY"}],
)
def test_blocked_response_raises_with_reason(reply):
    with pytest.raises(ValueError, match="SAFETY"):
        GenerateContentModel(URL, open_url=StubService(reply)).connect()(REQUEST)


@pytest.mark.parametrize(
    "status, error",
    [
        (429, QuotaExceeded),
        (401, ScorerSetupError),
        (403, ScorerSetupError),
        (404, ScorerSetupError),
        (500, HTTPError),
    ],
)
def test_http_statuses_map_to_retryable_fatal_or_per_video_errors(status, error):
    with pytest.raises(error):
        GenerateContentModel(URL, open_url=StubService(status)).connect()(REQUEST)


@pytest.mark.parametrize(
    "failure, error",
    [
        (URLError("no route to host"), ScorerSetupError),
        (
            HTTPError(
                URL, 403, "made-up failure", {}, io.BytesIO(b"cannot read a b/1.mp4")
            ),
            HTTPError,
        ),
        (TimeoutError("the reply took too long"), TimeoutError),
    ],
)
def test_unreachable_service_is_fatal_but_unreadable_video_or_timeout_is_not(
    failure, error
):
    def raise_failure(http_request, timeout: float):
        raise failure

    with pytest.raises(error):
        GenerateContentModel(URL, open_url=raise_failure).connect()(REQUEST)


def test_reads_token_from_executor_environment(monkeypatch):
    service = StubService({"choices": [{"message": {"content": None}}]})
    model = ChatCompletionsModel(
        URL, "viewer", key_variable="MADE_UP_TOKEN", open_url=service
    )
    with pytest.raises(ScorerSetupError, match="MADE_UP_TOKEN is not set"):
        model.connect()
    monkeypatch.setenv("MADE_UP_TOKEN", "made-up")
    model.connect()(REQUEST)
    assert service.call.get_header("Authorization") == "Bearer made-up"


def test_rejects_non_http_urls():
    with pytest.raises(ScorerSetupError, match="not an HTTP address"):
        GenerateContentModel("file:///notes.txt").connect()
