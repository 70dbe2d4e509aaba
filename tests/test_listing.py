"""Card extraction from listing pages written here, including sloppy markup."""

from tagloom.sources.listing import extract_cards, listing_cards

# A made-up page: an entity, a highlighted keyword, a line break, an unclosed <br> and card, a card
# without a link, one without a title em, and a script holding card-like text.
PAGE = (
    '<html><body><ul>'
    '<li class="gl-item"><div class="p-price"><strong><em>¥</em><i> 59.90 </i></strong></div>'
    '<div class="p-name p-name-type-2"><a href="//item.example.com/101.html">'
    '<em>A&amp;B <font class="k">夹克</font>\n新款</em><i class="promo-words"></i></a></div>'
    '<div class="p-shop"><span>店<br></span></div></li>'
    '<li class="gl-item gl-item-ad"><div class="p-price"><i>1,299.00</i></div>'
    '<div class="p-name p-name-type-2"><a><em>无链接</em></a></div></li>'
    '<li class="gl-item"><div class="p-price"><i>12</i></div>'
    '<div class="p-name p-name-type-2"><a href="/x/202.html">no em</a></div>'
    '<li class="gl-item"><div class="p-name p-name-type-2"><a href="//item.example.com/303.html"><em></em></a>'
    '</div><script>var s = "<li class=\\"gl-item\\">";</script>'
)


def test_extract_cards_rules():
    cards = list(extract_cards(PAGE, "https://search.example.com/Search?keyword=a"))
    assert cards[0] == ("A&B 夹克\n新款", "https://item.example.com/101.html", " 59.90 ")
    assert cards[1] == ("无链接", None, "1,299.00")
    assert cards[2] == (None, "https://search.example.com/x/202.html", "12")
    assert cards[3] == ("", "https://item.example.com/303.html", None)
    assert len(cards) == 4


def test_listing_cards_numbers_cards_per_page(spark):
    pages = spark.createDataFrame([(1, "https://s.example.com/p", PAGE), (2, "https://s.example.com/q", "")],
                                  "fetch_id long, url string, html string")
    rows = sorted(listing_cards(pages).collect())
    assert [(r.fetch_id, r.card_no) for r in rows] == [(1, 1), (1, 2), (1, 3), (1, 4)]
