"""Small web pages with their main text marked, from which the extraction model is trained.

An element with `data-main` and what it contains is main text; `data-other` ends that within it.
The pages are invented and stand for common layouts: news, blogs, shops, manuals, forums, old tables.
"""

TALK = "The council met on Monday to discuss the bridge, which has been closed since the flood of last spring."
MORE = "Nobody expected the repairs to take this long, yet the engineers found new cracks in two of the pillars."
LAST = "Work goes on."

PAGES = [
    f"""<html><body><header class="site-header"><a href="/">Daily News</a></header><nav class="main-nav"><ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a></li><li><a href="/c">Money</a></li></ul></nav>
    <div class="ad">Buy two, pay for one. Only this week.</div><div class="advert banner"><p>Our best offer yet, today only.</p></div>
    <article data-main><h1>Bridge stays closed</h1><p>{TALK}</p><p>{MORE}</p><p>{LAST}</p><h2>Next steps</h2><p>{TALK} {MORE}</p>
    <div data-other class="related"><h3>Read more</h3><ul><li><a href="/1">Flood of the year</a></li><li><a href="/2">River levels</a></li></ul></div></article>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/3">Mayor resigns</a></li></ul><p>Weather today: mild and dry in the whole of the valley, with a little wind from the west in the afternoon.</p><p>{TALK}</p></aside>
    <footer><p>&copy; Daily News. All rights reserved.</p><a href="/p">Privacy</a></footer></body></html>""",
    f"""<html><body><div id="cookie-notice" class="notice"><p>We use cookies to improve your visit. By staying here you agree that we and our partners store and read data on your device for these purposes.</p><button>OK</button></div>
    <div id="menu"><a href="/">Home</a> <a href="/about">About</a></div>
    <main data-main><article class="post"><h1>A week in the hills</h1><div class="entry-content"><p>{TALK}</p><blockquote><p>{MORE}</p></blockquote><ul><li>Bring warm clothes and a map.</li><li>Water is scarce.</li></ul><p>{LAST}</p></div>
    <div data-other class="share social"><a href="/f">Share</a> <a href="/t">Post</a></div>
    <section data-other id="comments" class="comments"><h2>3 comments</h2><div class="comment"><p>Great story, thank you for writing it. I was there too and saw it all.</p></div><div class="comment"><p>I do not agree with a word of this. {MORE}</p></div><ol><li class="comment"><p>When is the next part coming?</p></li></ol></section></article></main>
    <form class="newsletter"><p>Get our letter every week.</p><label>Mail</label><input></form><footer class="footer"><div>Made with care in a small town.</div></footer></body></html>""",
    f"""<html><body><div class="header"><div class="logo">Manuals</div><form class="search"><label>Search the manuals</label></form></div>
    <div class="sidebar"><ul><li><a href="/1">Install</a></li><li><a href="/2">Set up</a></li><li><a href="/3">Use</a></li></ul></div>
    <div class="content" id="content" data-main><h1>Set up</h1><p>{MORE}</p><pre>start --now</pre><table><tr><td>Port</td><td>The port on which it listens.</td></tr><tr><td>Name</td><td>Any name you like.</td></tr></table><p>{TALK}</p>
    <p>{LAST}</p></div><div class="pagination"><a href="/p">Previous</a> <a href="/n">Next</a></div><div class="footer"><p>Written by many hands. Copyright of the authors.</p></div></body></html>""",
    f"""<html><body><nav><ul><li><a href="/x">x</a></li><li><a href="/y">y,</a></li></ul></nav><div class="ad"><p>{TALK}</p></div>
    <article data-main><h1>The bridge</h1><p>{TALK}</p><p>{LAST}</p><p>Yes.</p><p>{MORE} {TALK} {MORE}</p><figure><figcaption>The bridge at dawn.</figcaption></figure><aside data-other><p>{MORE}</p></aside></article>
    <footer>&copy; A site &middot; {MORE}</footer></body></html>""",
    f"""<html><body><div role="banner"><p>The Gazette, every day since 1900.</p></div><div role="navigation"><a href="/a">News</a><a href="/b">Views</a></div>
    <div role="main" class="story-body" data-main><h1>Old mill to reopen</h1><p>{MORE}</p><div data-other class="promo sponsored"><p>Paid content: the finest flour you can buy, now in all good shops. {TALK}</p></div><p>{TALK}</p><p>{LAST}</p>
    <form data-other class="subscribe"><p>Sign up to read on. It takes a minute, costs nothing, and you can stop at any time with a single click.</p></form></div>
    <div role="complementary" class="widget"><p>Vote in our poll about the old mill.</p></div><div role="contentinfo"><p>Printed on paper from local woods.</p></div></body></html>""",
    f"""<html><body><header><h1>My pages</h1><p>Notes on this and that.</p></header><section class="notice alert"><p>This page moves to a new address next month, so please change your bookmarks and tell the people who link to it.</p></section>
    <section class="text" data-main><h2>On bread</h2><p>{TALK}</p><p>{MORE}</p><ol><li>Mix flour and water.</li><li>Wait.</li></ol><p>{LAST}</p></section>
    <section class="comments"><p>What a lovely recipe, I will try it on Sunday with my children.</p><p>{MORE}</p></section><form><p>Leave a reply. Your address is not shown.</p></form>
    <aside><p>{TALK}</p><p>{MORE}</p></aside><footer><p>{LAST}</p><p>{TALK}</p></footer></body></html>""",
    # Articles that no element of their own holds, and names that say nothing.
    f"""<html><body data-main><div data-other><a href="/">Start</a> <a href="/all">All texts</a></div><h1>The old bridge</h1><p>{TALK}</p><p>{MORE}</p><p>{LAST}</p><p>{MORE}</p><p>{TALK}</p>
    <div data-other>&copy; The town archive. Copying is allowed.</div></body></html>""",
    f"""<html><body data-main><nav data-other><ul><li><a href="/">Start</a></li><li><a href="/all">All</a></li></ul></nav><h1>Repairs</h1><p>{MORE}</p><p>{TALK}</p><p>{LAST}</p><h2>Costs</h2><p>{TALK}</p>
    <footer data-other><p>All rights reserved.</p></footer></body></html>""",
    f"""<html><body><div class="k3x"><div class="zq-81"><a href="/">Start</a> <a href="/new">New</a></div><div class="w0v" data-main><div class="xk-2"><h1>Cracks</h1><p>{TALK}</p><p>{MORE}</p><p>{LAST}</p></div></div>
    <div class="vv9"><div>Terms and conditions apply.</div></div></div></body></html>""",
    f"""<html><body><div><a href="/">Start</a> | <a href="/old">Older</a></div><div data-main><h1>Dear diary</h1>{TALK}<br><br>{MORE}<br><br>{LAST}<br>{TALK}</div><div>Powered by a small machine.</div></body></html>""",
    f"""<html><body data-main><h1>Report</h1>{MORE}<br><br>{TALK} {MORE}<br>{LAST}<div data-other><a href="/">Back</a></div><footer data-other><p>Copyright of the council.</p></footer></body></html>""",
    f"""<p data-main>{TALK}</p><p data-main>{MORE}</p><p data-main>{LAST}</p><div><a href="/">Back</a></div>""",
]
