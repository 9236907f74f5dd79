"""Web pages made up for training: ``data-main-text`` marks what is main text and what isn't.

They show common furniture of sites under its usual element and class names.
"""

PROSE = (
    "The river rose again after three days of rain, and the lower road was closed. Farmers moved their herds to the "
    "hill, while the school stayed open for those who could reach it."
)
SHORT = "The bridge held, as it had before."
CHROME = """<header class="site header banner masthead" data-main-text="no"><a href="/">The Valley Post</a><p class="tagline">News
since 1901</p></header><nav class="menu navigation navbar" data-main-text="no"><ul><li><a href="/a">News</a></li><li><a
href="/b">Sport</a></li></ul></nav><div class="breadcrumb breadcrumbs" data-main-text="no"><a href="/">Home</a></div>"""
ASIDE = """<aside class="sidebar widget" data-main-text="no"><h3>Most read</h3><ul><li><a href="/1">Ten quiet walks</a></li></ul></aside>
<div class="related recommended links" data-main-text="no"><h4>More stories</h4><p><a href="/2">Snow in May</a></p></div>"""
NOTICES = """<div class="notice cookie consent banner alert" role="alert" data-main-text="no"><p>We use cookies to improve this site.
By staying you agree.</p><button>Accept</button></div><div class="popup modal" data-main-text="no"><p>Read on for one coin a week.</p></div>"""
ADVERTS = """<div class="ad ads advert advertisement sponsored promo" data-main-text="no">Boots at half price, this week only.</div>
<section class="ad promo sponsor" data-main-text="no"><p>Sleep better on wool. Order today and save.</p></section>"""
FORMS = """<form class="newsletter subscribe signup" data-main-text="no"><p>Get our letter every Friday.</p><label>Mail</label><input></form>
<form class="search" data-main-text="no"><button>Search</button></form><div class="share social" data-main-text="no"><a href="/s">Share</a></div>"""
COMMENTS = """<section class="comments comment thread discussion responses" id="comments" data-main-text="no"><h3>Comments</h3><div
class="comment reply"><p class="author">Ann</p><p>I saw it from my window, and it was worse than you write here. Nobody warned us at
all.</p></div><div class="comment"><p>Thank you for this report, it is good to know.</p></div><ul><li class="comment">Same here.</li></ul></section>"""
FOOTER = """<footer class="footer copyright legal" data-main-text="no"><p>All rights reserved.</p><ul><li><a href="/c">Contact</a></li></ul></footer>"""
STORY = f"""<h1>Water over the lower road</h1><p>{PROSE}</p><h2>What comes next</h2><p>{SHORT}</p><p>{PROSE} {PROSE}</p><ul><li>{SHORT}</li>
<li>Two barns were lost.</li></ul><blockquote><p>{SHORT}</p></blockquote><p>{PROSE}</p><table><tr><th>Day</th><td>31</td></tr></table>
<h3>On the hill</h3><div><p>{PROSE}</p></div><ol><li>{SHORT}</li><li>{SHORT}</li></ol><h4>A note</h4><pre>{SHORT}</pre><section><h3>Later</h3>
<p>{PROSE}</p></section><figure><figcaption>{SHORT}</figcaption></figure><dl><dt>Bridge</dt><dd>{SHORT}</dd></dl>"""
LINKS = "<ul><li><a href='/a'>The bridge</a></li><li><a href='/b'>The barns</a></li><li><a href='/c'>A map</a></li></ul>"
LINKED = f"""{LINKS}<p><a href="/flood">{PROSE}</a></p><p><a href="/b">{SHORT}</a></p><ul><li><a href="/barns">Two barns were lost.</a></li><li><a
href="/hill">On the hill</a></li></ul><p>{PROSE} <a href="/b">{SHORT}</a></p><ol><li><a href="/d">{SHORT}</a></li></ol><h3><a href="/l">Later</a></h3>{LINKS}"""

PAGES = [
    f"<body>{CHROME}<article data-main-text='yes'>{STORY}</article>{ASIDE}{FOOTER}</body>",
    f"<body>{NOTICES}{CHROME}<main class='content' data-main-text='yes'>{STORY}</main>{COMMENTS}{FOOTER}</body>",
    f"<body>{CHROME}<div class='content post entry article' data-main-text='yes'>{STORY}{ADVERTS}<p>{PROSE}</p></div>{ASIDE}{FORMS}{FOOTER}</body>",
    f"<body>{CHROME}{ADVERTS}<article class='post' data-main-text='yes'>{STORY}{FORMS}{COMMENTS}</article>{FOOTER}</body>",
    f"<body>{CHROME}<div id='main' role='main' data-main-text='yes'><section class='body text'>{STORY}</section>{NOTICES}{ASIDE}</div>{COMMENTS}{FOOTER}</body>",
    f"<body data-main-text='yes'>{CHROME}{PROSE}<br><br>{PROSE} <a href='/b'>The bridge</a> held.{ADVERTS}{PROSE}<hr>{PROSE}{FOOTER}</body>",
    f"<body><a href='/'>Home</a> | <a href='/a'>News</a>{CHROME}<article data-main-text='yes'>{STORY}</article><a href='/n'>Next</a>{FOOTER}2013</body>",
    f"<body>{CHROME}<article data-main-text='yes'>{STORY}{LINKED}<p>{PROSE}</p>{LINKED}</article>{ASIDE}{FOOTER}</body>",
    f"<body>{CHROME}<main class='content' data-main-text='yes'><h1>Reports</h1>{LINKED}<p>{PROSE}</p>{LINKED}{LINKED}</main>{ASIDE}{COMMENTS}{FOOTER}</body>",
]
