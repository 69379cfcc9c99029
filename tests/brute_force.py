"""Plain Python, row-at-a-time reference implementations of the text processing rules."""

import regex

from mentionrank.functions.text import STOP_WORDS


def words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}_]+", (text or "").lower())


def key_words(key: str) -> set[str]:
    return set(words(key.replace("%20", " ")))


def mentions(text: str | None, key: str) -> bool:
    return bool(key_words(key)) and key_words(key) <= set(words(text))


def remove_stop_words(text: str) -> str:
    for word in STOP_WORDS:
        text = (
            text.replace(f" {word} ", " ")
            .removesuffix(f" {word}")
            .removeprefix(f"{word} ")
        )
        text = text.replace("  ", " ")
    return text


def normalize_text(text: str) -> str:
    text = regex.sub(r"\(.*?\)", " ", remove_stop_words(text.lower()))
    return " ".join(words(remove_stop_words(regex.sub(r"<.*?>", " ", text))))


def search_key(title: str, authors: list[str | None]) -> str:
    names = " ".join(name for name in authors if name is not None).strip()
    text = normalize_text(f"{title.partition(':')[0]} {names}")
    return "(" + "%20".join(sorted(text.split())) + ")"


def greedy_packs(keys: list[str], max_length: int) -> list[list[str]]:
    packs: list[list[str]] = []
    for key in keys:
        if packs and len("%20OR%20".join([*packs[-1], key])) < max_length:
            packs[-1].append(key)
        elif len(key) < max_length:
            packs.append([key])
    return packs


def trigrams(key: str) -> set[str]:
    text = key.strip("()").replace("%20", " ")
    return {text[i : i + 3] for i in range(len(text) - 2)}
