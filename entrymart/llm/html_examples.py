"""Generate a small dataset of labelled blocks from synthetic pages with common layouts.

Each layout is rendered several times with text of random length. Article text repeats one marker
word and all other text repeats another, which determines each block's label.
"""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from entrymart.llm.html_blocks import FEATURES, parse_blocks

_ARTICLE_WORD, _OTHER_WORD = "story", "other"

_LAYOUTS = (
    "<header>{label}<nav>{menu}</nav></header><article>{title}{story}</article><aside>{teasers}</aside>"
    "<footer>{note}{links}</footer>",
    "<div>{note}</div>{menu}<main><article><header>{title}{label}</header>{story}<div class='ad'>{note}</div>"
    "{story}{links}<footer>{note}</footer></article><section>{comments}</section></main><div>{note}</div>",
    "<header><h1>other</h1>{menu}</header><main>{story}<aside>{note}</aside>{story}<form>{label}{note}</form>"
    "<div id='comments'>{comments}</div></main>{teasers}{note}",
    "{links}<article>{title}{story}<article>{comments}</article></article><div>{comments}</div>{label}",
    "<div class='cookie-notice'>{note}</div><div id='menu'>{menu}</div><div>{title}{story}{links}</div>"
    "<div class='sidebar'>{label}{note}{teasers}</div><div class='comments'>{comments}</div><div>{note}</div>",
    "<div>{menu}</div><div>{note}</div><div>{title}{prose}{story}</div><div>{teasers}</div><div>{label}</div>",
    "<table><tr><td>{menu}{label}</td><td>{title}{prose}{story}</td><td>{teasers}</td></tr></table>{links}{note}",
    "<div class='nav'>{menu}{label}</div><div class='advert'>{note}</div>{story}<div id='footer'>{note}</div>",
    "{label}{menu}{title}{prose}{story}{prose}{links}{label}{menu}{label}",
    "{links}{label}{links}{prose}{story}{prose}{menu}{teasers}{links}{label}",
    "{story}",
    "<nav>{menu}</nav><div class='ad'>{note}</div>{title}{story}<div class='comments'>{comments}</div>",
    "<div>{menu}</div><div>{title}{prose}</div><div>{prose}{story}</div><div class='ad'>{note}</div>"
    "<div>{prose}{story}{prose}</div><div>{teasers}</div><div>{label}</div>",
)


def generate_labelled_blocks(
    spark: SparkSession, pages_per_layout: int = 8
) -> DataFrame:
    """Return block features with an ``is_content`` label. Produces a few thousand rows by default."""
    rng = random.Random(0)
    pages = (
        re.sub(r"{(\w+)}", lambda match: _render_placeholder(match[1], rng), layout)
        for layout in _LAYOUTS * pages_per_layout
    )
    texts, *feature_columns = zip(
        *(block for page in pages for block in parse_blocks(page))
    )
    labels = [text.startswith(_ARTICLE_WORD) for text in texts]
    return spark.createDataFrame(
        pa.table(dict(zip(FEATURES, feature_columns), is_content=labels))
    ).coalesce(1)


def _render_placeholder(placeholder: str, rng: random.Random) -> str:
    def make_text(min_words: int, max_words: int, word: str = _OTHER_WORD) -> str:
        return " ".join([word] * rng.randint(min_words, max_words))

    def make_link(max_words: int, word: str = _OTHER_WORD) -> str:
        return f"<a href='/'>{make_text(1, max_words, word)}</a>"

    def make_passage() -> str:
        short = make_text(1, 6, _ARTICLE_WORD)
        long = make_text(7, 90, _ARTICLE_WORD)
        with_link = f"<p>{rng.choice([short, long])} {make_link(4, _ARTICLE_WORD)}</p>"
        return rng.choice(
            [
                f"<h2>{short}</h2>",
                f"<ul><li>{short}<li>{short}</ul>",
                with_link,
                *[f"<p>{long}</p>"] * 2,
            ]
        )

    repeats = range(rng.randint(2, 6))
    return {
        "title": f"<h1>{make_text(1, 14, _ARTICLE_WORD)}</h1>",
        "story": "".join(make_passage() for _ in range(rng.randint(1, 9))),
        "prose": f"<p>{make_text(25, 120, _ARTICLE_WORD)}</p>",
        "menu": f"<ul>{''.join(f'<li>{make_link(3)}' for _ in repeats)}</ul>",
        "links": f"<p>{' | '.join(make_link(3) for _ in repeats)}</p>",
        "label": f"<p>{make_text(1, 7)}</p>",
        "note": f"<p>{make_text(3, 40)}</p>",
        "teasers": "".join(
            f"<h3>{make_link(8)}</h3><p>{make_text(5, 18)}</p>" for _ in repeats
        ),
        "comments": "".join(
            f"<div><p>{make_link(2)} {make_text(0, 3)}</p><p>{make_text(2, 80)}</p></div>"
            for _ in repeats
        ),
    }[placeholder]
