import itertools
import random

import numpy as np

from postlens.llm import extraction as m


def page(i, parts):
    """A made-up page around the given paragraphs."""
    side = " ".join(f"side{i}x{j}" for j in range(9))
    return (f"<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=/>{side}</a></ul></nav>"
            f"<div class='ad'>{side}</div><article><h1>Head {i}</h1>{''.join(f'<p>{p}' for p in parts)}</article><footer>&copy; {side}</footer>")


def test_messages_give_the_exact_marginals():
    tree = m.Page("<div><p>one</p><ul><li>two<li>three</ul></div><p>four")
    rng = np.random.default_rng(0)
    unary, pair = rng.normal(size=len(m.NAMES)), rng.normal(size=(2, 2))
    n = len(tree.parents)
    total, content = 0.0, np.zeros(n)
    for states in itertools.product((0, 1), repeat=n):
        score = sum(s * unary[f].sum() for s, f in zip(states, tree.features))
        weight = np.exp(score + sum(pair[states[p], s] for p, s in zip(tree.parents, states) if p >= 0))
        total, content = total + weight, content + weight * np.array(states)
    assert np.allclose(m.Forest([tree]).marginals(unary, pair)[0], content / total)


def test_articles_are_extracted_whole(spark):
    rng = random.Random(2)
    parts = {i: [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([1, 6, 70]))) for _ in range(5)] for i in range(120)}
    rows = [(i, f"u{i}", page(i, [f"<b>{p}</b>" if i % 2 else p for p in ps]), 1) for i, ps in parts.items()]
    rows += [(200, "a", None, 1), (201, "b", "", 1), (202, "c", page(1, ["a &lt;b&gt;\n  c<br>d &amp; é", "long " * 30000]), 1)]
    rows += [(203, None, "<body><div class='sidebar'><p>Much to see here</div><div class='post-content'><p>" + "Real text. " * 9
              + "<p>Short.</div><div id='comments'><p>I liked this!</div><form>Your name</form>", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {r.page_id: r for r in m.extract(pages).collect()}
    assert all(got[i].text == "\n".join([f"Head {i}", *ps]) for i, ps in parts.items())
    assert got[200].text == got[201].text == "" and got[200].n_chars == 0
    assert got[202].text == "Head 1\na <b> c d & é\n" + ("long " * 30000).strip()
    assert got[203].text == ("Real text. " * 9).strip() + "\nShort."
    assert m.extract(pages.limit(0)).count() == 0


def test_valid_pages_without_what_the_training_pages_have(spark):
    """Made-up pages: attributes of responsive tables, no end of the head, and
    no article element in the whole table."""
    long = "Plain words about a subject, enough of them to fill a paragraph of some length. " * 3
    menu = "<nav><ul><li><a href='/'>Home</a><li><a href='/x'>More</a></ul></nav>"
    table = "<table><tr><td data-label='Name'>Ada<td data-label=''>Lovelace<td own-label='x'>1815</table>"
    pages = [
        f"<html><head><title>T</title></head><body>{menu}<main><h1>Head</h1><p>{long}</p>{table}</main></body></html>",
        f"<html><head><title>T</title><meta charset=utf-8><body>{menu}<main><h1>Head</h1><p>{long}</p></main>",
        f"<title>T</title>{menu}<div class='content'><p>{long}</p><p>{long}</p></div>",
        f"<head><script>x</script>Bare words. <div class='content'><p>{long}</p></div>",
    ]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("url", m.F.lit("u"))
    got = {r.page_id: r.text for r in m.extract(frame).collect()}
    body = " ".join(long.split())
    assert got[0].startswith(f"Head\n{body}") and "Lovelace" in got[0]
    assert got[1] == f"Head\n{body}"
    assert got[2] == f"{body}\n{body}"
    assert body in got[3]
    assert not any("Home" in t for t in got.values())
