"""Words of a text, as benchmark matching and language models see them."""

from __future__ import annotations

# Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    return text.encode().translate(_WORDS).split() if text else []
