"""Small test corpora that cover edge cases. All text is synthetic."""

import re
from hashlib import sha256
from random import Random

SCHEMA = "doc_id bigint, text string, lang string"

# Column names that the operators use internally.
COLLIDING_COLUMNS = """
    key row result score kept spans cuts offset length ids start size id salt digest content node
    component bucket label fold features probability n_words word_counts sequence_id held_out
""".split()

_SYLLABLES = "an er in on re th ou ed ly ti sh é ñ ß 東".split()
_COMMON_WORDS = "the of and to a in is that it was".split()


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate random sentences in which about a third of the words are stop words."""

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    sentence_lengths = [12] * (num_words // 12) + [num_words % 12] * (
        num_words % 12 > 0
    )
    return " ".join(
        " ".join(generate_word() for _ in range(n)).capitalize() + "."
        for n in sentence_lengths
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents(
    seed: int = 0,
) -> list[tuple[int | None, str | None, str | None]]:
    """Build rows with nulls, blanks, duplicate texts and ids, shared passages and one long text."""
    rng = Random(seed)
    shared_passage = generate_prose(rng, 120)
    base_text = generate_prose(rng, 150)
    texts = [
        *(
            None,
            "",
            " ",
            " \t\n\v\f\r",
            "one",
            "One",
            "two words",
            "nul\0 and\0",
            "\xa0 \x85",
        ),
        *(
            base_text,
            base_text,
            base_text.replace(" ", " \n"),
            f" {base_text}",
            base_text.upper(),
        ),
        *(
            replace_random_words(rng, base_text, num_edits)
            for num_edits in (1, 2, 3, 4, 5, 6, 9)
        ),
        *(
            f"{generate_prose(rng, n)} {shared_passage}\n{generate_prose(rng, 90 - n)}"
            for n in range(0, 90, 9)
        ),
        *(generate_prose(rng, n) for n in (4, 5, 6, 9, 10, 34, 35, 36, 200, 700)),
        *(
            "a" * 400,
            "b" * 401,
            "ha " * 400,
            "line one\n\nline one\n \n \nline one\r\n# $5 <b>",
        ),
        "🎬 <|endoftext|> <s> <0x41> é İ " * 3,
        generate_prose(rng, 40_000) + " " + shared_passage,
    ]
    rows = [(3 * index - 7, text, "en") for index, text in enumerate(texts)]
    duplicate_text = generate_prose(rng, 110)
    null_id_text = generate_prose(rng, 100)
    rows += [(500, duplicate_text, "en")] * 2 + [
        (500, generate_prose(rng, 50), None),
        (2**62, "last", "xx"),
    ]
    rows += [
        (None, null_id_text, None),
        (None, null_id_text, "en"),
        (None, base_text, ""),
        (None, None, None),
    ]
    rng.shuffle(rows)
    return rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def hex_digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def least(ids) -> int | None:
    """Return the lowest non-null id, or None if there is none."""
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
