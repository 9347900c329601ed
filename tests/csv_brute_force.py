"""A plain-Python parser of delimited lines, used only to check the Spark scan.

It walks each file's lines in order with a character state machine, exactly as
the loader's rules describe, so the distributed scan can be compared against a
brute-force result.
"""

from __future__ import annotations

SEPARATORS = [",", ";", "\t", "|"]


def clean(line: str, first: bool) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if first and line.startswith("\ufeff"):
        line = line[1:]
    return line


def separator(first_line: str) -> str:
    counts = [first_line.count(s) for s in SEPARATORS]
    return SEPARATORS[counts.index(max(counts))]


def parse_file(lines: list[str], dialect: str = "dq", sep: str | None = None):
    """Records of one file as lists of (value, quoted); lines already in order, deduplicated."""
    if not lines:
        return []
    texts = [clean(t, i == 0) for i, t in enumerate(lines)]
    sep = sep or separator(texts[0])
    quote = {"dq": '"', "bs": '"', "sq": "'", "none": None}[dialect]
    records = []
    fields: list[tuple[str | None, bool]] = []
    buf: list[str] = []
    state = "start"  # start, plain, quoted, after
    quoted = False

    def end_field():
        nonlocal buf, quoted
        text = "".join(buf)
        fields.append((text if (quoted or text != "") else None, quoted))
        buf, quoted = [], False

    for li, text in enumerate(texts):
        if li > 0:
            if state == "quoted":
                buf.append("\n")
            else:
                records.append(fields)
                fields = []
                state = "start"
        i = 0
        while i < len(text):
            ch = text[i]
            if state == "start":
                if quote is not None and ch == quote:
                    state, quoted = "quoted", True
                elif ch == sep:
                    end_field()
                else:
                    buf.append(ch)
                    state = "plain"
            elif state == "plain":
                if ch == sep:
                    end_field()
                    state = "start"
                else:
                    buf.append(ch)
            elif state == "quoted":
                if dialect == "bs" and ch == "\\":
                    if i + 1 < len(text):
                        buf.append(text[i + 1])
                        i += 1
                    else:
                        buf.append("\\")
                elif ch == quote:
                    if dialect != "bs" and i + 1 < len(text) and text[i + 1] == quote:
                        buf.append(quote)
                        i += 1
                    else:
                        state = "after"
                else:
                    buf.append(ch)
            elif state == "after":
                if ch == sep:
                    end_field()
                    state = "start"
                else:
                    buf.append(ch)
            i += 1
        if state != "quoted":
            end_field()
    if state == "quoted":
        end_field()
    records.append(fields)
    return records
