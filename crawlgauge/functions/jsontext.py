"""Validate JSON strings and parse documents that exceed Spark's parser limits.

``try_parse_json`` returns null both for invalid JSON and for valid documents that exceed its limits. This
module distinguishes the two and reparses valid documents without the string and number length limits.
The key length and depth limits cannot be raised, so long keys and deep subtrees are replaced with indexed
placeholders and stored as strings alongside the document::

    [DOCUMENT, SENTINEL, [LONG KEY, ...], [DEEP SUBTREE, ...]]

Spark stops parsing after the first value and ignores trailing content. The sentinel is a random token that
the input cannot predict, so it is the second element only if the input was exactly one value. The
placeholder is the string SENTINEL INDEX SENTINEL for a key, and SENTINEL -INDEX SENTINEL for a subtree.

All regexes use possessive quantifiers, so they run in linear time and constant stack space on any input.
"""

from secrets import token_hex

from crawlgauge.functions.literals import let, literal

NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

_SENTINEL = token_hex(8)
_UNLIMITED = 2**31 - 1

# The parser limits keys to 50,000 UTF-16 code units, and one character may need two.
_MAX_KEY_LENGTH = 25_000

# The parser allows 1,000 nesting levels. Deeper documents are accessible by path only to this depth.
MAX_PARSE_DEPTH = 200

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_KEY = f"{_STRING}{_SPACE}:{_SPACE}"

# JSON grammar without bracket matching: each comma-separated item is one leaf with any brackets around it.
_OPENING = rf"(?:\[{_SPACE}(?!\])|\{{{_SPACE}{_KEY})"
_LEAF = rf"(?:{_STRING}|{NUMBER}|true|false|null|\[{_SPACE}\]|\{{{_SPACE}\}})"
_ITEM = rf"{_OPENING}*+{_LEAF}[ \t\r\n\]}}]*+"
_VALID_TOKEN_SEQUENCE = rf"\A{_SPACE}{_ITEM}(?:,{_SPACE}(?:{_KEY})?+{_ITEM})*+\z"

_LONG_KEY = rf'"(?:[^"\\]|\\.){{{_MAX_KEY_LENGTH},}}+"{_SPACE}:'
_UP_TO_LONG_KEY = rf'\G((?:[^"]++|(?!{_LONG_KEY}){_STRING})*+)({_STRING})'
_UP_TO_BRACKET = rf'\G((?:[^"\[\]{{}}]++|{_STRING})*+)([\[\]{{}}])'
_UP_TO_WHITE_SPACE = rf'((?:[^"\s]++|{_STRING})*+)\s*+'

# Safe to use as a delimiter because valid JSON never contains this control character unescaped.
_SPLIT_MARKER = "\x01"


def is_valid_json(text: str) -> str:
    """Check whether a string is exactly one RFC 8259 JSON value, of any length or depth. Never returns null.

    A regex validates the token sequence. Bracket matching is left to the parser, which skips over the
    document's structure without materializing it. The structure is checked both inside an array and inside
    an object, because the first alone would accept a list of values and the second a list of members.
    """
    skeleton = f"regexp_replace({text}, {literal(f'{_STRING}|{NUMBER}')}, '\"\"')"
    bracket_counts_match = " AND ".join(
        f"octet_length(replace(skeleton, '{opening}')) = octet_length(replace(skeleton, '{closing}'))"
        for opening, closing in ("[]", "{}")
    )
    probe_json = """concat('{"a":[', skeleton, '],"b":', skeleton, ',"paired":true}')"""
    is_parseable = f"from_json({probe_json}, 'paired boolean', map('maxNestingDepth', '{_UNLIMITED}')).paired"
    has_valid_nesting = let(
        f"{bracket_counts_match} AND {is_parseable}", skeleton=skeleton
    )
    return f"(if({text} RLIKE {literal(_VALID_TOKEN_SEQUENCE)}, {has_valid_nesting}, false) IS TRUE)"


def minify_json(text: str) -> str:
    """Remove whitespace outside string literals, returning null for invalid JSON.

    The document is not reserialized, so key order and number formatting are preserved, and there is no
    size or depth limit.
    """
    stripped = f"regexp_replace({text}, {literal(_UP_TO_WHITE_SPACE)}, '$1')"
    minified = rf"if({text} RLIKE '\\s', {stripped}, {text})"
    return f"CASE WHEN {has_sentinel(parse_fast_path(text))} OR {is_valid_json(text)} THEN {minified} END"


def parse_fast_path(text: str) -> str:
    """Parse JSON into a variant under the default limits. The result is valid only if ``has_sentinel`` is true."""
    return f"try_parse_json(concat('[', {text}, ',\"{_SENTINEL}\"]'))"


def has_sentinel(variant: str) -> str:
    return f"(try_variant_get({variant}, '$[1]', 'string') <=> '{_SENTINEL}')"


def parse_slow_path(text: str, any_depth: bool = True) -> str:
    """Parse valid JSON into a variant, allowing strings, keys and numbers of any length.

    Returns null if the document exceeds the 128 MB variant limit or, without ``any_depth``, is nested 1,000
    levels deep. Deep subtrees are extracted only after parsing the full document has failed.
    """
    if not any_depth:
        return _parse_with_long_keys(text, "'[]'")
    pruned_json = f"concat_ws('', transform(parts, (part, nth) -> if(nth % 2 = 1, {_placeholder('-nth')}, part)))"
    subtrees = "to_json(transform(parts, (part, nth) -> if(nth % 2 = 1, part, NULL)))"
    attempt = let(
        _parse_with_long_keys(pruned_json, subtrees),
        parts=f"if(cut, {_split_at_max_depth(text)}, array({text}))",
    )
    return f"aggregate(array(false, true), CAST(NULL AS variant), (parsed, cut) -> coalesce(parsed, {attempt}))"


def _split_at_max_depth(text: str) -> str:
    """Split valid JSON into segments; odd-indexed ones are arrays or objects deeper than ``MAX_PARSE_DEPTH``.

    Brackets are the odd-indexed tokens. A bracket's depth is derived from its index among all brackets and its
    index among those of the same kind (opening or closing), so no stack or running count is needed.
    """
    minified = f"regexp_replace({text}, {literal(_UP_TO_WHITE_SPACE)}, '$1')"
    tokens = f"split(regexp_replace({minified}, {literal(_UP_TO_BRACKET)}, '$1{_SPLIT_MARKER}$2{_SPLIT_MARKER}'), '{_SPLIT_MARKER}')"
    indices = "sequence(0, size(tokens) - 1)"
    open_indices, close_indices = (
        f"filter({indices}, n -> tokens[n] IN ('{a}', '{b}'))" for a, b in ("[{", "]}")
    )
    starts = (
        f"filter({open_indices}, (n, nth) -> 2 * nth - n div 2 = {MAX_PARSE_DEPTH})"
    )
    ends = f"filter({close_indices}, (n, nth) -> n div 2 - 2 * nth = {MAX_PARSE_DEPTH + 1})"
    boundaries = f"concat(array(0), flatten(zip_with({starts}, {ends}, (a, b) -> array(a, b + 1))), array(size(tokens)))"
    segment = "concat_ws('', slice(tokens, cuts[n - 1] + 1, cuts[n] - cuts[n - 1]))"
    return let(
        f"transform(sequence(1, size(cuts) - 1), n -> {segment})",
        tokens=tokens,
        cuts=boundaries,
    )


def _placeholder(index: str) -> str:
    return f"concat('\"{_SENTINEL}', {index}, '{_SENTINEL}\"')"


def _parse_with_long_keys(text: str, subtrees: str) -> str:
    segments = f"split(regexp_replace({text}, {literal(_UP_TO_LONG_KEY)}, '$1{_SPLIT_MARKER}$2{_SPLIT_MARKER}'), '{_SPLIT_MARKER}')"
    # Decode keys before measuring and indexing them, since the same key can be escaped in many ways.
    decoded_key = "from_json(concat('[', piece, ']'), 'array<string>')[0]"
    keys = f"transform(pieces, (piece, nth) -> if(nth % 2 = 1, {decoded_key}, NULL))"
    placeholder = _placeholder("array_position(keys, key) - 1")
    body = f"concat_ws('', zip_with(pieces, keys, (piece, key) -> if(length(key) > {_MAX_KEY_LENGTH}, {placeholder}, piece)))"
    envelope = f"concat('{{\"all\":[', {body}, ',\"{_SENTINEL}\",', to_json(keys), ',', {subtrees}, ']}}')"
    wrapped_json = let(envelope, pieces=segments, keys=keys)
    parser_options = f"map('maxStringLen', '{_UNLIMITED}', 'maxNumLen', '{_UNLIMITED}')"
    return f"from_json({wrapped_json}, 'all variant', {parser_options}).all"


def may_have_long_keys(root: str) -> str:
    return f"(try_variant_get({root}, '$[2]') IS NOT NULL)"


def restore_key(key: str, root: str) -> str:
    """Resolve a key placeholder in the variant ``root`` to the original key; other keys are unchanged."""
    long_key = f"try_variant_get({root}, concat('$[2][', replace({key}, '{_SENTINEL}'), ']'), 'string')"
    return f"if(startswith({key}, '{_SENTINEL}'), {long_key}, {key})"


def restore_text(text: str, root: str) -> str:
    """Replace placeholders in JSON serialized from the variant ``root`` with the original keys and subtrees."""
    long_key = f"to_json(try_variant_get({root}, concat('$[2][', piece, ']')))"
    subtree = (
        f"try_variant_get({root}, concat('$[3][', substring(piece, 2), ']'), 'string')"
    )
    restored = f"CASE WHEN nth % 2 = 0 THEN piece WHEN startswith(piece, '-') THEN {subtree} ELSE {long_key} END"
    segments = f"split({text}, '\"{_SENTINEL}|{_SENTINEL}\"')"
    return f"array_join(transform({segments}, (piece, nth) -> {restored}), '')"
