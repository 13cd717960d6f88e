"""Random filler text for synthetic training examples, so models learn structure instead of topic."""

from random import Random

_STOP_WORDS = (
    "the of and to a in is it at on for with by from de la el en le der die und".split()
)


def generate_filler_word(rng: Random) -> str:
    return "".join(
        map(rng.choice, ("bcdfghlmnprstvz", "aaeeiioué") * rng.randint(1, 4))
    )


def generate_filler_words(rng: Random, count: int, opening: bool = False) -> str:
    """Generate words with occasional commas and full stops. ``opening`` capitalises the first."""
    words = []
    for _ in range(count):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.35
            else generate_filler_word(rng)
        )
        if opening or rng.random() < 0.05:
            word = word.capitalize()
        punctuation = rng.choices(("", ",", "."), (10, 1, 1))[0]
        words.append(word + punctuation)
        opening = punctuation == "."
    return " ".join(words)
