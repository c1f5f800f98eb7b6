"""Teacher client for a chat-completions HTTP endpoint."""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pairmill.errors import SettingsError
from pairmill.settings import Experiment
from pairmill.teachers.batched import Message, Prompt
from pairmill.teachers.retry import ERROR_WAITS, RATE_LIMIT_WAITS, RATE_LIMITED, SUCCESS

TIMEOUT_SECONDS = 60

# Sends a POST given (url, headers, body). Returns the status code (None if there was no response) and response body.
Transport = Callable[[str, Mapping[str, str], bytes], tuple[int | None, bytes]]


def http_post(
    url: str, headers: Mapping[str, str], body: bytes
) -> tuple[int | None, bytes]:
    """Send a single HTTP POST request with a timeout. This is the default transport."""
    try:
        with urllib.request.urlopen(
            urllib.request.Request(url, body, dict(headers)), timeout=TIMEOUT_SECONDS
        ) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as exc:
        return exc.code, b""
    except (OSError, http.client.HTTPException):
        return None, b""


@dataclass(frozen=True)
class ChatApiTeacher:
    """Sends one request per instruction to ``settings.base_url``, with up to three attempts and backoff.

    A request that is still rate limited on its last attempt gets an empty answer. Any other final failure
    raises, which fails the whole batch.
    """

    settings: Experiment
    post: Transport = http_post
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if not self.settings.base_url:
            raise SettingsError("A remote teacher needs the setting base_url.")

    def answer(self, instructions: list[str], prompt: Prompt) -> list[str]:
        return [
            self._complete(prompt.conversation(instruction))
            for instruction in instructions
        ]

    def _complete(self, messages: list[Message]) -> str:
        settings = self.settings
        url = f"{settings.base_url.rstrip('/')}/chat/completions"
        headers = {"Content-Type": "application/json"}
        if settings.api_key:
            headers["Authorization"] = f"Bearer {settings.api_key}"
        sampling = {
            "temperature": settings.temperature,
            "max_tokens": settings.max_tokens,
        }
        body = json.dumps(
            {
                "model": settings.teacher_model,
                "messages": messages,
                **sampling,
                **settings.extra_body,
            }
        )

        status = None
        for rate_limit_wait, error_wait in zip(RATE_LIMIT_WAITS, ERROR_WAITS):
            status, response = self.post(url, headers, body.encode())
            if status == SUCCESS:
                content = json.loads(response)["choices"][0]["message"].get("content")
                return content if isinstance(content, str) else ""
            self.sleep(rate_limit_wait if status == RATE_LIMITED else error_wait)
        if status != RATE_LIMITED:
            raise ConnectionError(
                f"the last attempt ended with {status or 'no response'}"
            )
        return ""

    def close(self) -> None:
        """No-op: each request uses its own connection, so there is nothing to release."""
