"""Web pages with a label on every text block, for training the main-text model.

Pages are put together from fragments of common layouts, filled with words of random
letters. ``{m}`` stands for a main text, ``{o}`` for any other; each comes with a mark that
says so. A fragment's tags, classes and kinds of text are what the model can learn from.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

MAIN, OTHER = "\ue000", "\ue001"

TOP = [
    '<nav><ul>{links}</ul></nav>', '<div class="menu"><ul>{links}</ul></div>', '<div id="navigation">{links}</div>',
    '<header><a href="/">{o1}</a><p>{o2}</p></header>', '<div class="header"><h2>{o1}</h2></div>', '<div class="breadcrumbs"><a>{o1}</a> <a>{o1}</a></div>',
    '<div class="cookie-notice"><p>{o3}</p><button>{o1}</button></div>', '<div class="ad">{o3}</div>', '<div class="banner advert"><p>{o2}</p></div>',
    '<form action="/search"><label>{o1}</label><input name="q"><button>{o1}</button></form>',
]
SIDE = [
    '<aside><h3>{o1}</h3><ul>{links}</ul></aside>', '<div class="sidebar"><h4>{o1}</h4><p>{o3}</p><ul>{links}</ul></div>',
    '<aside class="related"><h3>{o1}</h3><p>{o3}</p></aside>', '<div class="ad">{o3}</div>', '<div class="share social">{links}</div>',
    '<div class="newsletter"><p>{o2}</p><form><input><button>{o1}</button></form></div>',
]
BODY = [
    '<p>{m3}</p>', '<p>{m3}</p>', '<p>{m3}', '<p><b>{m3}<br>', '<p>{m2}</p>', '<h2>{m1}</h2><p>{m3}</p>', '<ul><li>{m2}</li><li>{m2}</li></ul>', '<p>{m1}</p>',
    '<blockquote><p>{m3}</p></blockquote>', '<table><tr><td>{m1}</td><td>{m1}</td></tr></table>', '<pre>{m2}</pre>', '<figure><img><figcaption>{m2}</figcaption></figure>', '<div>{m3}</div>',
]
INSIDE = ['<div class="ad">{o3}</div>', '<aside><p>{o3}</p></aside>', '<div class="share">{links}</div>', '<div class="notice"><p>{o2}</p></div>']
WHOLE = [
    '<article><h1>{m1}</h1>{body}</article>', '<article><h1>{m2}</h1>{body}</article>', '<main><article><header><h1>{m1}</h1></header>{body}</article></main>',
    '<main><h1>{m1}</h1>{body}</main>', '<div class="content"><h1>{m1}</h1>{body}</div>', '<div id="post" class="entry"><h1>{m1}</h1>{body}</div>', '<div class="article-body"><h1>{m1}</h1>{body}</div>',
]
AFTER = [
    '<section class="comments"><h3>{o1}</h3><div class="comment"><p>{o3}</p></div><div class="comment"><p>{o3}</p></div></section>',
    '<div id="comments"><ol><li><p>{o3}</p></li><li><p>{o2}</p></li></ol></div>', '<div class="related"><ul>{links}</ul></div>',
]
BOTTOM = ['<footer>&copy; {o2}</footer>', '<footer><p>{o2}</p><ul>{links}</ul></footer>', '<div class="footer">&copy; {o3}</div>', '<footer>{o3}</footer>']


def labelled_pages(count: int, seed: int = 1) -> Iterator[str]:
    """Pages whose texts start with MAIN or OTHER."""
    draw = random.Random(seed)

    def text(mark: str, size: int) -> str:
        words = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(1, 9))) for _ in range(draw.randint(*((1, 5), (4, 14), (10, 90))[size - 1]))]
        marks = ["." if size > 1 and draw.random() < 0.12 else "," if size > 1 and draw.random() < 0.08 else "" for _ in words]
        return mark + " ".join(map("".join, zip(words, marks, strict=True))).capitalize() + "." * (size == 3 or draw.random() < 0.3)

    def filled(fragment: str) -> str:
        while "{links}" in fragment:
            fragment = fragment.replace("{links}", "".join(f'<li><a href="/">{text(OTHER, 1)}</a></li>' for _ in range(draw.randint(2, 7))), 1)
        for mark, letter in ((MAIN, "m"), (OTHER, "o")):
            for size in (1, 2, 3):
                while (place := f"{{{letter}{size}}}") in fragment:
                    fragment = fragment.replace(place, text(mark, size), 1)
        return fragment

    def some(fragments: list[str], most: int) -> str:
        return "".join(draw.sample(fragments, draw.randint(0, most)))

    for _ in range(count):
        body = draw.choices(BODY, k=draw.randint(1, 12))
        if draw.random() < 0.3:
            body.insert(draw.randint(0, len(body)), draw.choice(INSIDE))
        parts = [some(TOP, 4), some(SIDE, 1), draw.choice(WHOLE).replace("{body}", "".join(body)), some(SIDE, 2), some(AFTER, 1), draw.choice(BOTTOM)]
        yield f"<!DOCTYPE html><html><head><title>x</title></head><body>{filled(''.join(parts))}</body></html>"
