import pytest


@pytest.fixture(scope="session")
def near_texts():
    """Made-up texts: random words, near copies with one word changed, exact copies, and odd rows."""
    import random

    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    texts: list[str | None] = []
    passage = " ".join(word() for _ in range(30))
    for k in range(60):
        base = [word() for _ in range(r.choice((40, 90, 200)))]
        texts.append(" ".join(base) + (" " + passage if k % 3 == 0 else ""))
        for _ in range(r.choice((0, 0, 1, 6))):
            changed = list(base)
            changed[r.randrange(len(base))] = word()
            texts.append(" ".join(changed))
    return [*texts, texts[0], texts[0], None, None, "", "  ", "one", "ONE", "a b c", "x " * 5000]
