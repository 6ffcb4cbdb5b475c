"""A chat template that escapes message text to prevent control marker injection."""

import re

# The control markers that open and close a turn for each role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# For any other role, the role name is written between the first two markers.
FALLBACK_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
MARKERS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_MARKERS,
)

_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")
_OPENER_TO_ROLE = {opener: role for role, (opener, _) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    """Double every backslash, then insert a backslash after the first character of every control marker."""
    return _MARKER_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render_turn(role: str, text: str) -> list[str]:
    """Render a turn as alternating control markers and escaped text, starting and ending with a marker."""
    if role in ROLE_MARKERS:
        opener, closer = ROLE_MARKERS[role]
        return [opener, escape(text), closer]
    opener, separator, closer = FALLBACK_MARKERS
    return [opener, escape(role), separator, escape(text), closer]


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    parts = iter(_MARKER_PATTERN.split(formatted)[1:])
    marker_text_pairs = zip(parts, parts)
    turns = []
    for opener, text in marker_text_pairs:
        role, text = (
            (_OPENER_TO_ROLE[opener], text)
            if opener in _OPENER_TO_ROLE
            else (text, next(marker_text_pairs)[1])
        )
        turns.append((unescape(role), unescape(text)))
        next(marker_text_pairs)
    return turns
