"""Page and embedding operators on small rows; the pages are made up for the tests."""

import base64
import hashlib

import numpy as np

from signalworks.llm import warc_archive
from signalworks.llm.embedding_dedup import near_embeddings
from signalworks.llm.html_text import main_text, with_main_text
from signalworks.llm.warc_archive import read_archives, write_archives
from signalworks.session import run_dir

PROSE = "The river rose by two metres overnight and the lower bridge was closed to all traffic until noon. " * 2


def test_article_without_furniture():
    page = f"""<html><head><title>No</title><script>var x = "</p>";</script></head><body class="has-sidebar"><header>Site</header>
    <nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">Accept</div><article><h1>High &amp; dry</h1>
    <p><b>{PROSE}<br><p>Short.\n  line</p><div class=ad>Buy</div><form><input><p>Search</form>
    <section id="comments"><p>{PROSE}</p></section></article><aside>More</aside><footer>&copy; me</footer>"""
    assert main_text(page) == f"High & dry\n{PROSE.strip()}\nShort. line"


def test_page_without_landmarks():
    links = "".join(f"<li><a href='/{at}'>go {at}</a></li>" for at in range(8))
    page = f"<body><ul>{links}</ul><div><h2>Title</h2><p>{PROSE}</p><p>{PROSE}</p><p>Fin</p></div><ul>{links}</ul></body>"
    assert main_text(page).split("\n") == ["Title", PROSE.strip(), PROSE.strip(), "Fin"]


def test_article_over_several_groups():
    links = "".join(f"<li><a href='/{at}'>go {at}</a></li>" for at in range(8))
    parts = [f"<{tag}><h2>{tag}</h2><p>{PROSE}</p></{tag}>" for tag in ("section", "div", "blockquote")]
    page = f"<body><div>Log in</div><ul>{links}</ul><div>{''.join(parts)}<ul><li>{PROSE}<li>Fin</ul></div><ul>{links}</ul></body>"
    text = PROSE.strip()
    assert main_text(page).split("\n") == ["section", text, "div", text, "blockquote", text, text, "Fin"]


def test_names_of_classes_do_not_hide_the_article():
    text = PROSE.strip()
    inner = f"<h1>Title</h1><p>{PROSE}</p><div class=sidebar>Tags</div><div id=comments><p>{PROSE}</p><p>{PROSE}</p></div>"
    for name in ("content has-sidebar", "noSidebar", "banner", "sidebar-left"):
        for page in (f"<div class='{name}'><article>{inner}</article></div>", f"<article><div class='{name}'>{inner}</div></article>", f"<div class='{name}'>{inner}</div>"):
            assert main_text(f"<body><div class=menu>Home</div>{page}</body>").split("\n") == ["Title", text], page


def test_link_lists_inside_an_article():
    links = "".join(f"<li><a href='/{at}'>go {at}</a></li>" for at in range(8))
    facts = "<ul><li>Flour<li>Salt</ul><table><tr><td><a href=/x>Bridge</a><td>2 m</table>"
    text = PROSE.strip()
    page = f"<article><h1>Title</h1><p>{PROSE}</p><div><ul>{links}</ul></div>{facts}<p>{PROSE}</p></article>"
    assert main_text(page).split("\n") == ["Title", text, "Flour", "Salt", "Bridge", "2 m", text]
    assert main_text(f"<main><ul>{links}</ul></main>").count("go") == 8


def test_left_out_head_end_and_inline_icons():
    text = PROSE.strip()
    for head in ("<head><title>No</title><body>", "<head><meta charset=utf-8><title>No</title>", "<head><title>No</title></head><body>"):
        assert main_text(f"<html>{head}<article><h1>Yes</h1><p>{PROSE}</p></article>") == f"Yes\n{text}"
    page = f"<article><p>Press <svg><title>x</title><path d=''/></svg> or <button>go</button> to <i>leave</i>.</p><p>{PROSE}</article>"
    assert main_text(page) == f"Press or to leave.\n{text}"


def test_marked_lines_and_headings_over_left_out_lists():
    links = "".join(f"<li><a href='/{at}'>go {at}</a></li>" for at in range(8))
    text = PROSE.strip()
    page = f"""<article><h1>Title</h1><p class="ad">Buy now</p><p>{PROSE}</p><h2>Part</h2><h3>Detail</h3><p>{PROSE}</p>
    <p class=share>Share this</p><h2>Related</h2><ul>{links}</ul></article>"""
    assert main_text(page).split("\n") == ["Title", text, "Part", "Detail", text]
    assert main_text("<article><h1>Only a title</h1></article>") == "Only a title"


def test_very_deep_pages_stay_cheap():
    page = "<body>" + "".join(f"<div><p>{PROSE}" for _ in range(5000))
    assert main_text(page).count("\n") == 4999


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "plain words"), (4, "u", "<p"), (None, None, "<p>x</p>")]
    found = {row.page_id: row.text for row in with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (found[1], found[2], found[3], found[None]) == ("", "", "plain words", "x")


def test_archives_round_trip(spark):
    same = "<p>equal</p>" * 50
    rows = [(at, f"http://example.org/{at}", f"<p>{at} é</p>" * (at + 1)) for at in range(40)]
    rows += [(50, None, same), (51, "http://example.org/a b", same), (49, "x", same), (60, "x", None), (61, "x", ""), (None, "x", same)]
    folder = run_dir(spark, "archive-test")
    write_archives(spark, spark.createDataFrame(rows, "page_id long, url string, html string"), folder, file_bytes=2000, shard_bytes=20_000)
    found = {row.page_id: row for row in read_archives(spark, folder).collect()}
    assert len(found) == len(rows) and spark.read.parquet(f"{folder}/manifest").count() > 3
    for page_id, _, html in rows:
        body, row = (html or "").encode(), found[page_id]
        holder = {49: 51, 50: 51, 60: 61}.get(page_id)
        assert (row.payload_bytes, row.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (row.record_type, row.refers_to) == (("revisit", holder) if holder else ("response", None))
        assert row.payload is None if holder else bytes(row.payload) == body


def test_one_far_page_does_not_move_the_others_into_one_shard(spark):
    rows = [(at, 5_000) for at in range(3000)] + [(1 << 62, 10), (-(1 << 62), 10), (None, 10)]
    starts = warc_archive.shard_starts(spark.createDataFrame(rows, "page_id long, bytes long"), 1_000_000)
    assert len(starts) == 17 and max(np.diff(starts[1:16])) < 200


def test_links_survive_a_common_direction(spark):
    """Unrelated vectors have a mean cosine of 0.9, pairs lie just above the threshold."""
    numbers = np.random.default_rng(8)
    unit = lambda values: values / np.linalg.norm(values, axis=1, keepdims=True)
    noise = unit(numbers.normal(size=(6000, 64)))
    noise[:, 0] = 0
    base = unit(np.eye(64)[0] * 3 + unit(noise))
    side = numbers.normal(size=base.shape)
    side = unit(side - (side * base).sum(axis=1, keepdims=True) * base)
    twins = (0.9815 * base + np.sqrt(1 - 0.9815**2) * side)[:1500]
    rows = [(at, vector.tolist(), 1) for at, vector in enumerate(np.vstack([base, twins]))]
    found = {row.vec_id: row.n_links for row in near_embeddings(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    everyone = np.vstack([base, twins])
    links = (everyone @ everyone.T >= 0.98).sum(axis=1) - 1
    assert links.sum() >= 3000 and sum(found.values()) >= 0.99 * links.sum()


def test_embedding_links_match_brute_force(spark):
    numbers = np.random.default_rng(6)
    base = numbers.normal(size=(150, 24))
    vectors = np.vstack([base, base[:60] + numbers.normal(size=(60, 24)) * 0.12, base[:30]])
    labels = numbers.integers(0, 3, 150).tolist()
    labels = labels + labels[:60] + labels[:30]
    rows = [(at, vector.tolist(), label) for at, (vector, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [None] * 24, 1), (904, base[0].tolist(), None), (905, [1.0], 1), (906, [], 1)]
    found = {row.vec_id: row for row in near_embeddings(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.where(linked, group, len(rows)).min(axis=1)
    assert linked.sum() > 330
    assert [(found[at].n_links, found[at].component_id) for at in range(len(rows))] == list(zip((linked.sum(axis=1) - 1).tolist(), group.tolist()))
    assert all(found[at].n_links == 0 and found[at].kept for at, _, _ in odd)
