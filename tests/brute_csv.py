"""A sequential, character-by-character reader of the staged CSV dialect.

It is the plain statement of the dialect that the distributed record
assembly must reproduce: a field starting with a double quote runs to its
closing quote (``""`` is a literal quote, commas and line breaks are
literal), characters after the closing quote are kept, a quote elsewhere is
an ordinary character, and an unclosed quote runs to the end of the file.
"""

from __future__ import annotations


def decode(raw: bytes) -> str:
    text = raw.decode("utf-8", errors="replace")
    return text[:-1] if text.endswith("\r") else text


def records(lines: list[tuple[int, bytes]], header_lines: int = 1):
    """Yield ``(start_line, record_text, fields)`` for one file's lines."""
    body = [(no, decode(raw)) for no, raw in sorted(lines) if no > header_lines]
    i = 0
    while i < len(body):
        start, text = body[i]
        if text == "":
            i += 1
            continue
        parts = [text]
        fields, field, state = [], [], "start"
        j = i
        while True:
            for ch in text:
                if state == "start":
                    if ch == '"':
                        state = "quoted"
                    elif ch == ",":
                        fields.append("")
                    else:
                        field.append(ch)
                        state = "bare"
                elif state == "bare":
                    if ch == ",":
                        fields.append("".join(field))
                        field, state = [], "start"
                    else:
                        field.append(ch)
                elif state == "quoted":
                    if ch == '"':
                        state = "quote_seen"
                    else:
                        field.append(ch)
                elif state == "quote_seen":
                    if ch == '"':
                        field.append('"')
                        state = "quoted"
                    elif ch == ",":
                        fields.append("".join(field))
                        field, state = [], "start"
                    else:
                        field.append(ch)
                        state = "bare"
            if state == "quoted" and j + 1 < len(body):
                j += 1
                field.append("\n")
                text = body[j][1]
                parts.append(text)
                continue
            break
        fields.append("".join(field))
        yield start, "\n".join(parts), fields
        i = j + 1


def classify(fields: list[str], n: int, max_chars: int = 256):
    if len(fields) != n:
        return False, "FIELD_COUNT"
    if any(len(f) > max_chars for f in fields):
        return False, "TOO_LONG"
    return True, None


def null_tokens(value: str):
    return None if value in ("NULL", "\\N", "") else value
