"""Scorers for multimodal models served over HTTP.

Each video is passed by URI, with the rubric and a required JSON response schema. The service fetches
the video itself, so no media content passes through Spark.
"""

import json
import os
import urllib.error
import urllib.request
from abc import abstractmethod
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass
from functools import partial
from http import HTTPStatus
from typing import Any

from reelgauge.errors import QuotaExceeded, ScorerSetupError
from reelgauge.scoring.calls import Client, Scorer
from reelgauge.scoring.requests import Request

Json = dict[str, Any]

# These indicate an endpoint error, unless the response body names the video that the service could not fetch.
_REJECTED_STATUS_CODES = {
    HTTPStatus.FORBIDDEN,
    HTTPStatus.NOT_FOUND,
    HTTPStatus.METHOD_NOT_ALLOWED,
    HTTPStatus.GONE,
}


@dataclass(frozen=True)
class HostedModel(Scorer):
    """Base class for a model served at ``url``. Subclasses implement the service's wire format.

    ``key_variable`` names the executor environment variable that holds the bearer token, which
    keeps the token out of serialised tasks. Override ``open_url`` to add proxies or other
    authentication methods, such as short-lived tokens.
    """

    url: str
    _: KW_ONLY
    key_variable: str | None = None
    timeout: float = 300.0
    open_url: Callable[..., Any] = urllib.request.urlopen

    @abstractmethod
    def body(self, request: Request) -> Json:
        """Build the JSON request body: the video first, then the instructions in order."""

    @abstractmethod
    def reply_text(self, response: Json) -> str | None:
        """Extract the generated text from the service's response."""

    def connect(self) -> Client:
        if not self.url.startswith(("http://", "https://")):
            raise ScorerSetupError(f"{self.url!r} is not an HTTP address")
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            if not os.environ.get(self.key_variable):
                raise ScorerSetupError(
                    f"{self.key_variable} is not set on this executor"
                )
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        return partial(self._ask, headers)

    def _ask(self, headers: dict[str, str], request: Request) -> str | None:
        http_request = urllib.request.Request(
            self.url, json.dumps(self.body(request)).encode()
        )
        for name, value in headers.items():
            # Regular headers would leak the token to a redirect target.
            http_request.add_unredirected_header(name, value)
        try:
            with self.open_url(http_request, timeout=self.timeout) as response:
                return self.reply_text(json.load(response))
        except urllib.error.HTTPError as exc:
            if exc.code == HTTPStatus.TOO_MANY_REQUESTS:
                raise QuotaExceeded(str(exc)) from exc
            if exc.code == HTTPStatus.UNAUTHORIZED:
                raise ScorerSetupError(
                    f"{http_request.host} refused the credentials"
                ) from exc
            if (
                exc.code in _REJECTED_STATUS_CODES
                and request.uri.rpartition("/")[2].encode() not in exc.read()
            ):
                raise ScorerSetupError(
                    f"{http_request.host} turned down the endpoint with status {exc.code}"
                ) from exc
            raise
        except urllib.error.URLError as exc:
            raise ScorerSetupError(
                f"{http_request.host} cannot be reached: {exc.reason}"
            ) from exc


@dataclass(frozen=True)
class GenerateContentModel(HostedModel):
    """Scorer for a ``generateContent`` endpoint. The URL specifies the model."""

    def body(self, request: Request) -> Json:
        template = request.template
        video = {"fileData": {"fileUri": request.uri, "mimeType": request.mime_type}}
        return {
            "contents": [
                {
                    "role": "user",
                    "parts": [
                        video,
                        *({"text": text} for text in template.instructions),
                    ],
                }
            ],
            "generationConfig": {
                "temperature": template.temperature,
                "topP": template.top_p,
                "seed": template.seed,
                "maxOutputTokens": template.max_output_tokens,
                "responseMimeType": template.response_mime_type,
                "responseSchema": template.response_schema,
            },
        }

    def reply_text(self, response: Json) -> str:
        candidate = (response.get("candidates") or [{}])[0]
        parts = candidate.get("content", {}).get("parts")
        if not parts:
            raise ValueError(
                f"no answer was given: {candidate.get('finishReason') or response.get('promptFeedback')}"
            )
        return "".join(part.get("text", "") for part in parts)


@dataclass(frozen=True)
class ChatCompletionsModel(HostedModel):
    """Scorer for a chat-completions endpoint that accepts video URLs. ``model`` names the model to use."""

    model: str

    def body(self, request: Request) -> Json:
        template = request.template
        video = {"type": "video_url", "video_url": {"url": request.uri}}
        text_parts = [{"type": "text", "text": text} for text in template.instructions]
        response_schema = {"name": "rubric_answers", "schema": template.response_schema}
        return {
            "model": self.model,
            "messages": [{"role": "user", "content": [video, *text_parts]}],
            "temperature": template.temperature,
            "top_p": template.top_p,
            "seed": template.seed,
            "max_tokens": template.max_output_tokens,
            "response_format": {"type": "json_schema", "json_schema": response_schema},
        }

    def reply_text(self, response: Json) -> str | None:
        return response["choices"][0]["message"]["content"]
