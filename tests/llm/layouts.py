"""Synthetic HTML test pages. Each contains the same article, whose blocks are ``ARTICLE_LINES``."""

from tests.llm.texts import prose

FIRST = f"{prose(40, 1)}."
SECOND = f"{prose(30, 2)}."
OTHER_PARAGRAPHS = [f"{prose(20 + 5 * n, -n)}." for n in range(1, 7)]
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About", "Shop")
)
COMMENTS = "".join(
    f"<div><b>reader{n}</b><p>{OTHER_PARAGRAPHS[n]}</p></div>" for n in range(1, 4)
)
THREAD = "".join(
    f"<div class=msg><p>user{n} wrote:<p>{prose(60, n)}.</div>" for n in range(50, 80)
)
TITLE = "<h1>Title</h1>"
OPENING = f"<p>{FIRST}</p>"
PART = f"<h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND}</p>"
ARTICLE = TITLE + OPENING + PART
ARTICLE_LINES = ["Title", FIRST, "Part", "one", "two", SECOND]

# Layouts used while designing the features and the page generator.
KNOWN_LAYOUTS = {
    "divs": f"<div><ul>{MENU}</ul></div><div>{prose(9, 3)}.</div><div>{ARTICLE}</div><div>© Site",
    "comments": f"<div><p>We use cookies.</p></div><div><div>{ARTICLE}</div><div>{COMMENTS}</div>",
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{ARTICLE}<td><p>{OTHER_PARAGRAPHS[0]}<tr><td>Imprint</table>",
    "no paragraphs": f"<div><div>{ARTICLE.replace('p>', 'div>')}</div><div><h3>More</h3>{MENU}",
    "flat": f"<ul>{MENU}</ul>{ARTICLE}<p><a href=/>Home</a><p>© Site. All rights reserved.",
    "form": f"<form><div>Log in</div><article>{ARTICLE}</article><div>{COMMENTS}</div></form>",
    "wide main": f"<main><article>{ARTICLE}</article><div><h3>More</h3><p>{OTHER_PARAGRAPHS[0]}</div></main>",
    "sidebar layout": f'<div class="layout sidebar-right"><article>{ARTICLE}</article></div>',
    "comments open": f'<article class="post comments-open">{ARTICLE}</article>',
    "widget": f'<div class="widget Blog"><div class="post-body entry-content">{ARTICLE}</div>',
    "form around content": f'<form><div id="content">{ARTICLE}</div></form>',
    "related work": f'<article>{TITLE}{OPENING}<section id="related-work">{PART}</section>',
    "inline advert": f'<article>{TITLE}{OPENING}<ins class="ad">{OTHER_PARAGRAPHS[0]}</ins>{PART}</article>',
    "German comments": f'<article>{ARTICLE}<div id="kommentare"><p>{OTHER_PARAGRAPHS[1]}</p></div></article>',
    "all furniture": f"""<body class="has-sidebar"><header><h1>Site</h1></header>
        <nav><ul>{MENU}</ul></nav><div id="cookieNotice"><p>{prose(30, 3)}.</p></div><main>
        <article class="post tag-social"><header>{TITLE}</header>{OPENING}
        <div class="ad-slot"><p>{prose(25, 4)}.</p></div><h2>Part</h2><ul><li>one<li>two</ul>
        <form><p>{prose(20, 5)}.</p></form><p>{SECOND}</p><footer>Filed</footer></article>
        <section id="comments"><article><p>{prose(90, 6)}.</p></article></section></main>
        <aside><p>{prose(50, 7)}.</p></aside><div>{prose(8, 8)}</div><footer>© Site</footer>""",
}

# Held-out layouts modeled on common site software, written after the model was frozen. Tuning
# against them would bias the evaluation; move a layout to ``KNOWN_LAYOUTS`` first.
UNSEEN_LAYOUTS = {
    "blog theme": f"""<div id="page" class="site"><a class="skip-link" href="#c">Skip</a>
        <header id="masthead"><p class="site-title"><a href=/>Blog</a></p><nav><ul>{MENU}</ul></nav>
        </header><div id="primary" class="content-area"><main id="main" class="site-main">
        <article class="post-7 post type-post status-publish hentry category-news">
        <header class="entry-header">{TITLE}</header><div class="entry-content">{OPENING}{PART}
        <div class="sharedaddy sd-sharing-enabled"><h3>Share this:</h3><ul>{MENU}</ul></div></div>
        <footer class="entry-footer">Posted in <a href=/>News</a></footer></article>
        <div id="comments" class="comments-area"><h2 class="comments-title">2 thoughts</h2>
        <ol class="comment-list"><li class="comment even"><article class="comment-body">
        <div class="comment-content"><p>{OTHER_PARAGRAPHS[4]}</p></div></article></ol></div></main></div>
        <aside id="secondary" class="widget-area"><p>{OTHER_PARAGRAPHS[0]}</p></aside></div>""",
    "wiki": f"""<div id="content" class="mw-body" role="main"><div id="siteNotice">{OTHER_PARAGRAPHS[0]}</div>
        {TITLE}<div id="bodyContent"><div class="mw-parser-output">{OPENING}{PART}</div>
        <div class="printfooter">Retrieved from <a href=/>the wiki's address</a></div></div></div>
        <div id="mw-navigation"><h2>Navigation menu</h2><div class="portal"><ul>{MENU}</ul></div>
        </div><div id="footer" role="contentinfo"><ul><li>{OTHER_PARAGRAPHS[1]}</ul></div>""",
    "grid": f"""<div class="navbar navbar-expand-lg"><ul class="navbar-nav">{MENU}</ul></div>
        <div class="container mt-5"><div class="row"><div class="col-lg-8">{ARTICLE}</div>
        <div class="col-lg-4"><div class="card mb-4"><div class="card-header">About</div>
        <div class="card-body">{OTHER_PARAGRAPHS[0]}</div></div></div></div></div>
        <div class="py-5 bg-dark"><p class="m-0 text-center">Copyright © Site</p></div>""",
    "utility classes": f"""<div class="flex min-h-screen flex-col"><div class="sticky top-0 z-40">
        <ul class="flex gap-4">{MENU}</ul></div><div class="mx-auto max-w-3xl px-4">
        <div class="prose dark:prose-invert">{ARTICLE}</div></div>
        <div class="border-t py-8 text-sm text-gray-500"><p>{OTHER_PARAGRAPHS[0]}</p></div></div>""",
    "manual": f"""<div class="related" role="navigation"><h3>Navigation</h3><ul>{MENU}</ul></div>
        <div class="document"><div class="bodywrapper"><div class="body" role="main">
        <section id="title">{TITLE}{OPENING}<section id="part">{PART}</section></section></div>
        </div><div class="docsidebar" role="navigation"><h3>Contents</h3><ul>{MENU}</ul></div></div>
        <div class="footer">Created with a generator.</div>""",
    "newspaper": f"""<div class="o-page"><div class="c-cookie-bar"><p>{OTHER_PARAGRAPHS[1]}</p></div>
        <div class="c-story"><div class="c-story__head">{TITLE}</div><div class="c-story__body">
        {OPENING}<div class="c-ad c-ad--inline"><span>Advertisement</span></div>
        <aside class="c-pullbox"><h4>Read also</h4><a href=/>{OTHER_PARAGRAPHS[0]}</a></aside>{PART}</div>
        <div class="c-newsletter-box"><h3>Morning briefing</h3><p>{OTHER_PARAGRAPHS[2]}</p></div></div>""",
    "hashed names": f"""<div id="root"><div class="css-1x2kq9"><div class="css-8atqhb">
        <a href=/>Sign in</a></div><div class="css-k008qs"><div class="css-q0ww3e">{ARTICLE}</div>
        <div class="css-17xejub"><h2>More from this author</h2><div><a href=/><h3>One</h3>
        <p>{OTHER_PARAGRAPHS[0]}</p></a></div><div><a href=/><h3>Two</h3><p>{OTHER_PARAGRAPHS[1]}</p></a></div>""",
    "content system": f"""<div class="dialog-off-canvas-main-canvas"><div class="layout-container">
        <div class="region region-header"><ul class="menu">{MENU}</ul></div>
        <div class="region region-content"><div class="block-page-title">{TITLE}</div>
        <div class="node node--type-page node--promoted"><div class="field field--name-body">
        {OPENING}{PART}</div></div></div><div class="region region-sidebar-first"><h2>Events</h2>
        <p>{OTHER_PARAGRAPHS[2]}</p></div></div></div>""",
    "nested tables": f"""<center><table width=760><tr><td colspan=2><font size=5>My home page</font>
        <tr><td width=160><a href=/>Home</a><br><a href=/>Links</a><br><a href=/>Guest book</a>
        <td><table><tr><td>{ARTICLE}</table><tr><td colspan=2><font size=1>Last changed in May.""",
    "custom elements": f"""<app-root><app-header><a href=/>Brand</a></app-header><router-outlet>
        <app-article><div>{TITLE}{OPENING}<amp-ad><div>{OTHER_PARAGRAPHS[0]}</div></amp-ad>{PART}</div>
        </app-article><app-comments>{COMMENTS}</app-comments></router-outlet>
        <app-footer><p>{OTHER_PARAGRAPHS[0]}</p></app-footer></app-root>""",
    "French": f"""<div id="bandeau"><p>Le journal</p></div><div id="rubriques"><ul>{MENU}</ul></div>
        <div id="principal"><div class="billet">{ARTICLE}</div><div id="commentaires">
        <h3>Vos réactions</h3>{COMMENTS}</div></div><div id="colonne"><p>{OTHER_PARAGRAPHS[0]}</p></div>""",
    "Dutch": f"""<div class="kop"><ul>{MENU}</ul></div><div class="bericht">{ARTICLE}
        <div class="reacties"><h3>Reacties</h3>{COMMENTS}</div></div><div class="voet">Colofon""",
    "long thread": f"""<main><article>{ARTICLE}</article><div class="thread">{THREAD}</div>""",
    "teaser articles": f"""<header><h1><a href=/>Daily</a></h1></header><article>{ARTICLE}</article>
        <section><h2>Latest</h2><article><h3><a href=/>A</a></h3><p>{OTHER_PARAGRAPHS[0]}</p></article>
        <article><h3><a href=/>B</a></h3><p>{OTHER_PARAGRAPHS[1]}</p></article></section>""",
    "page builder": f"""<div class="builder-section"><div class="builder-widget-wrap">
        <div class="builder-widget builder-widget-heading">{TITLE}</div>
        <div class="builder-widget builder-widget-text-editor">{OPENING}</div>
        <div class="builder-widget builder-widget-text-editor">{PART}</div></div></div>
        <footer><p>{OTHER_PARAGRAPHS[0]}</p></footer>""",
    "roles only": f"""<div role="banner">The site</div><div role="navigation"><ul>{MENU}</ul></div>
        <div role="main">{ARTICLE}</div><div role="complementary"><p>{OTHER_PARAGRAPHS[5]}</p></div>
        <div role="alertdialog" aria-label="Privacy"><p>{OTHER_PARAGRAPHS[4]}</p></div>""",
}
