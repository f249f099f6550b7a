"""Splitting texts into plain words, for the operators that ignore case and punctuation."""

from __future__ import annotations

# ASCII capitals to small letters, and ASCII punctuation and control characters to spaces.
_PLAIN = bytes(i if i > 127 else ord(chr(i).lower()) if chr(i).isalnum() else ord(" ") for i in range(256))


def plain(text: bytes | None) -> bytes:
    """A UTF-8 text in lower case with spaces for punctuation, byte for byte; empty for null."""
    return (text or b"").translate(_PLAIN)


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; none for null."""
    return plain(text).split()
