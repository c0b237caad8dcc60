"""Plain versions of the span formats, for comparison."""
import hashlib


def text_of(spans, kinds):
    return ",".join(f"{k}:{a}:{b}" for a, k, b in
                    sorted(spans, key=lambda s: (s[0], kinds.index(s[1]))))


def digest(spans, kinds):
    return hashlib.sha256(text_of(spans, kinds).encode()).hexdigest()
