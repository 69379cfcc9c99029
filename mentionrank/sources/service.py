"""The counts API rate limit, and a single-request HTTP transport for external clients."""

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from http.client import HTTPException

from mentionrank.defaults import COUNTS_URL

# Requests a URL and returns the HTTP status and body; both are None on timeout or connection error.
Transport = Callable[[str], tuple[int | None, str | None]]


@dataclass(frozen=True)
class RateLimit:
    """A limit of ``per_second`` API calls. Due requests are batched in ``wave``-long windows."""

    per_second: float = 1 / 3
    wave: timedelta = timedelta(minutes=15)

    @property
    def per_wave(self) -> int:
        return max(1, int(self.per_second * self.wave.total_seconds()))


def http_transport(
    token: str, endpoint: str = COUNTS_URL, timeout: float = 30
) -> Transport:
    """Create a transport that sends HTTP GET requests with a bearer token.

    URLs come from table data, so the token is only sent to ``endpoint``. Any other URL returns
    status 421 (Misdirected Request) without making a request.
    """

    def send(url: str) -> tuple[int | None, str | None]:
        if not url.startswith(endpoint):
            return 421, None
        request = urllib.request.Request(urllib.parse.quote(url, safe="%/:=&?()"))
        request.add_unredirected_header("Authorization", f"Bearer {token}")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")
        except (OSError, HTTPException):
            return None, None

    return send
