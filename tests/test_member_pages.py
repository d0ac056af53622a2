"""Member links on made-up pages with near misses."""

from playrec.operators.extract import page_links

BASE = "https://community.example"


def block(onclick, inner):
    return f'<div {onclick}>{inner}</div>'


def nested(link):
    return f"<div><div><div><span>{link}</span></div></div></div>"


def test_only_exact_blocks_and_links_count():
    go = lambda name, attribute="onclick": f"""{attribute}="top.location.href='{BASE}/id/{name}'" """
    link = lambda path: f'<a href="{BASE}{path}">x</a>'
    page = "".join([
        block(go("one"), nested(link("/id/one"))),
        block(go("two", "onClick"), nested(link("/id/two"))),
        block(go("three"), nested(link("/id/bad-name"))),
        block(go("four"), f"<span>{nested(link('/id/four'))}</span>"),
        block(go("five"), nested(link("/profiles/5"))),
        block(f"""onclick="alert(1);top.location.href='{BASE}/id/six'" """, nested(link("/id/six"))),
        block(go("bad-name"), nested(link("/id/seven"))),
        block(go("Имя_8"), nested(link("/id/Имя_8"))),
    ])
    assert page_links(page, BASE) == [(0, f"{BASE}/id/one", "one"), (1, f"{BASE}/id/two", "two"), (5, f"{BASE}/id/Имя_8", "Имя_8")]
