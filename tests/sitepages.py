"""A tiny made-up listing site for the tests: pages rendered from parameters."""

from __future__ import annotations

import datetime as dt

RUN = dt.datetime(2024, 1, 1, 6, 0, 0)


def detail_page(price="IDR 4,500,000,000", location="Canggu", tenure="lease hold\n/ 25 years",
                bathrooms="2", land="4.5", year=True, furnishing="semi frunished", pool_class="available",
                code=True, name=True):
    parts = []
    if name:
        parts.append('<h1 class="name"> Garden Villa </h1>')
    if code:
        parts.append('<span class="code">V1</span>')
    if price is not None:
        parts.append(f'<div class="regular-price">{price}</div>')
    parts.append(f'<div class="colswidth20">place\nLocation\n{location}</div>')
    parts.append(f'<div class="colswidth20">key\nStatus\n{tenure}</div>')
    parts.append('<div class="available"><i>bed</i><span>Rooms</span><i>bed</i><span>Bedrooms\n3</span>'
                 f'<i>bath</i><span>{bathrooms}</span></div>')
    parts.append('<div class="property-description-row flexbox"><p>Code</p><p>Area</p><p>Status</p>'
                 f'<p>Land Size\n{land}</p></div>')
    row2 = "<p>View</p>" + ("<p>Year Built: 2019</p>" if year else "") + "<p>Building Size\n220</p>"
    if furnishing is not None:
        row2 += f"<p>Furnished\n{furnishing}</p>"
    parts.append(f'<div class="property-description-row flexbox">{row2}</div>')
    parts.append(f'<div class="flexbox-wrap"><p class="{pool_class}">\n<i>pool</i>Pool</p>'
                 '<p><i>car</i>Parking</p></div>')
    return "<html><body>" + "\n".join(parts) + "</body></html>"


def capture(url, currency, html, attempt=1, final_url=None, kind="detail", run=RUN):
    return (run, kind, url, final_url or url, currency, attempt, run + dt.timedelta(minutes=5), html)


def index_page(links, last_page=2):
    cards = "".join(f'<div class="box property-item"><a href="{u}">x</a></div>' for u in links)
    items = "".join(f'<li class="page-item">{i}</li>' for i in ["Prev", *range(1, last_page + 1), "Next"])
    return f'<div id="box">{cards}</div><ul id="pagination">{items}</ul>'
