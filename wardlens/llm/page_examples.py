"""Invented web pages whose text blocks are labelled, to fit the block costs on.

A ``+`` at the start of a block marks it as part of the article.
"""

PAGES = [
    # An article element between menus and a footer.
    """<body><header><a href=/>The Harbour Post</a></header><nav><ul><li><a href=/n>News</a><li><a href=/s>Sport</a>
    <li><a href=/w>Weather</a></ul></nav><div class=ad>Fresh fish at half the price, only this week.</div>
    <article><h1>+Ferry returns after winter repairs</h1><p>+By our reporter<p>+The old ferry sailed again on Monday, two
    weeks earlier than the yard had promised, and the first cars were on board before sunrise.<p>+It was full.
    <p>+Crossings run every hour until the end of autumn, when the second engine is due for its own repairs.
    <h2>+What it costs</h2><p>+Four coins.</article><aside><h3>Most read</h3><a href=/1>Storm closes the pier</a></aside>
    <footer><p>© The Harbour Post<p><a href=/p>Privacy</a></footer>""",
    # A blog without semantic elements.
    """<body><div class=menu><a href=/>Home</a> <a href=/about>About</a></div><div><h1>+How I mended a clock</h1>
    <p>+My neighbour brought me a clock that had not moved for ten years, and I said that I would have a look.
    <p>+The spring was broken.<p>+I ordered another one from a small shop, waited for three weeks and fitted it with a pair of
    tweezers and a good deal of patience.<ul><li>+One spring<li>+Two screws</ul><p>+It ticks.</div>
    <div><p>We use cookies to improve your visit.<p>Accept</div>
    <div class=comments><h3>2 comments</h3><p>Lovely work, mine has been silent since the spring as well.<p>Thanks!</div>
    <div>Copyright, all rights reserved</div>""",
    # Comments as articles of their own, and a newsletter form.
    """<body><main><article><header><h1>+Ein Garten auf dem Dach</h1></header><p>+Seit drei Jahren wachsen Tomaten und
    Bohnen auf dem Dach der Schule, und in diesem Sommer gab es zum ersten Mal genug für alle Klassen.<p>+Die Bienen kamen von allein.
    <blockquote>+Wir gießen am Morgen.</blockquote></article><article><p>Das ist eine sehr schöne Idee, bei uns gäbe es auch Platz dafür.</article>
    <article><p>Wer gießt denn in den Ferien?</article></main><form><p>Newsletter abonnieren<label>E-Mail</label></form>
    <footer>Impressum und Datenschutz</footer>""",
    # A page that one form encloses.
    """<body><form action=/page><div><a href=/>Start</a></div><div><h1>+Opening of the new library</h1><p>+The new library
    opens on the first Saturday of May, with readings for children in the morning and a concert in the evening.<p>+Entry is free.
    <p>+Books can be returned at the old building until the end of the month, after which it will be closed for good.</div>
    <div class=sidebar><p>Search the catalogue<p><a href=/h>Opening hours</a></div></form>""",
    # Short paragraphs and a list of links after the article.
    """<body><div class="site-banner">Spring sale</div><section class=content><h1>+La sopa de mi abuela</h1><p>+Para cuatro.
    <p>+Corta las cebollas.<p>+Ponlas en la olla con el aceite y espera hasta que tomen color, sin dejar de mover.<p>+Añade agua.
    <p>+Sirve la sopa caliente, con pan del día anterior y un poco de queso por encima si te gusta.</section>
    <div><h3>También te puede gustar</h3><ul><li><a href=/1>Pan de maíz</a><li><a href=/2>Tarta de manzana</a></ul></div>
    <div>Este sitio usa cookies. Aceptar</div><div class=footer>Aviso de privacidad</div>""",
    # A notice above and a reader's long comment below.
    """<body><div>Ce site utilise des cookies pour mesurer son audience. Accepter tout</div><article><h1>+Le marché déménage</h1>
    <p>+À partir de mardi, le marché se tient sur la place de la gare, car la halle doit être repeinte avant l'hiver.
    <p>+Rien d'autre ne change.<p>+Les places de parking restent gratuites jusqu'à midi, comme la mairie l'avait promis au printemps.</article>
    <section class=comments><article><p>Je trouve que la nouvelle place est bien trop petite pour autant de monde le samedi matin.</article>
    <article><p>Enfin.</article></section><div><a href=/a>Abonnez-vous</a></div>""",
    # Documentation with a table.
    """<body><nav><a href=/1>Guide</a><a href=/2>Reference</a></nav><main><h1>+Pump settings</h1><p>+The pump has three
    settings, which differ in how much water they move and in how loud they are at night.<table><tr><th>+Setting<th>+Litres
    <tr><td>+Low<td>+20<tr><td>+High<td>+55</table><p>+Do not run it dry.</main><div class=share>Share this page</div>
    <div>Advertisement</div><footer><a href=/t>Terms</a></footer>""",
]
