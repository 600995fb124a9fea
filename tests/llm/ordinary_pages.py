"""Hand-written pages of ordinary kinds, made up for the tests; ``@@`` starts each block of the main text."""

PAGES = {
    "blog": """<body class="home blog"><div id="top"><a href="/">Ann's Kitchen Diary</a></div><h2 class="post-title">@@Why my sourdough failed</h2>
<div class="entry"><p>@@I have been baking bread for ten years, and last week everything went wrong.</p><p>@@The starter was cold, so the dough did not rise at all.</p></div>
<div id="credits">Powered by WordPress</div></body>""",
    "bare": """<html><body><h1>@@Notes on the old mill</h1><p>@@The mill was built in 1804 by two brothers who came from the coast.</p>
<p>@@It burned down twice, and the last owner sold the stones to a farmer.</p></body></html>""",
    "bare text": """<body>@@This is a short note that I keep here so that I can find it again.<p>@@The second part explains how the pump in the cellar is switched on.</body>""",
    "newsletter": """<div class="wrap"><div class="logo">The Daily Harbour</div><div class="txt"><h1>@@Council votes for new bridge</h1>
<p>@@The council voted on Tuesday to replace the old bridge, which has been closed since March.</p><p>@@Work is expected to start in the spring and to take two years.</p></div>
<div class="box"><h3>Get our newsletter</h3><p>Sign up for free and never miss a story.</p><input type=email><button>Subscribe</button></div></div>""",
    "link menu": """<div><a href=/a>Start</a> | <a href=/b>Pictures</a> | <a href=/c>Guestbook</a></div><div><h2>@@Our trip to the lakes</h2>
<p>@@We left early in the morning and reached the first lake before noon.</p><p>@@The water was so clear that we could see the fish from the road.</p></div>""",
    "hashed classes": """<div id="root"><div class="css-1x9ab"><a href="/">Home</a><a href="/news">News</a><a href="/sport">Sport</a></div><div class="css-77fq2"><h1 class="css-a81kz">@@Rain ends the long drought</h1>
<p class="css-p0">@@Farmers in the valley were relieved when the rain came on Sunday night.</p><p class="css-p0">@@Most of the reservoirs are now half full, the water board said.</p></div>
<div class="css-zz81">© 2021 Valley Media. All rights reserved.</div></div>""",
    "table layout": """<TABLE><TR><TD colspan=2><B>Welcome to Bob's Radio Page</B></TD></TR><TR><TD><A HREF=a.htm>Home</A><BR><A HREF=b.htm>Radios</A><BR><A HREF=c.htm>Links</A></TD>
<TD><P>@@The first set that I repaired was a small valve radio from my grandfather.</P><P>@@It had a broken transformer, and I had to wind a new one by hand.</P></TD></TR></TABLE>""",
    "documentation": """<nav class="toc"><ul><li><a href=#i>Install</a></li><li><a href=#u>Usage</a></li></ul></nav><main><h1>@@Using the parser</h1><p>@@The parser reads a file line by line and returns a list of records.</p>
<pre>@@records = parse("data.txt")</pre><p>@@If a line is broken, an error is raised with the number of the line.</p></main><footer>Built with Sphinx</footer>""",
    "recipe": """<header><a href=/>Tasty Plates</a></header><div class="recipe"><h1>@@Lentil soup</h1><p>@@This soup is quick to make and keeps for three days in the fridge.</p><ul><li>@@200 g red lentils</li><li>@@1 onion</li><li>@@2 carrots</li></ul>
<p>@@Fry the onion, add the rest with a litre of water and cook for twenty minutes.</p></div><aside><h4>You may also like</h4><a href=/x>Pea soup</a><a href=/y>Bean stew</a></aside>""",
    "comments": """<article><h1>@@Cycling to work in winter</h1><p>@@Good gloves matter more than a good coat, as I learned in my first winter.</p></article>
<div id="comments"><h3>2 comments</h3><div class="comment"><b>Tom</b><p>Thanks for this, I agree about the gloves.</p></div><div class="comment"><b>Eva</b><p>What about the ice?</p></div></div>""",
    "cookie box": """<div id="cookieConsent">This website uses cookies. By using it you agree to our policy. <button>OK</button></div><section><h1>@@The history of the lighthouse</h1>
<p>@@The lighthouse was lit for the first time in 1871 and could be seen from twenty miles away.</p><p>@@Three families lived there until the lamp was automated.</p></section>""",
    "german": """<div class="kopf"><a href="/">Startseite</a> <a href="/kontakt">Kontakt</a></div><div class="inhalt"><h1>@@Der Garten im Herbst</h1><p>@@Im Herbst werden die Beete abgeräumt und die Rosen geschnitten.</p>
<p>@@Wer jetzt Zwiebeln setzt, hat im Frühling die ersten Blumen.</p></div><div class="fuss"><a href="/impressum">Impressum</a> <a href="/datenschutz">Datenschutz</a></div>""",
    "social": """<div id="page"><div class="story-body"><h1>@@Museum opens a new wing</h1><p>@@Visitors can see more than three hundred paintings that were kept in the cellar for decades.</p></div>
<ul class="social-links"><li><a href=#>Facebook</a></li><li><a href=#>Twitter</a></li><li><a href=#>Email</a></li></ul></div>""",
    "advert inside": """<main><h1>@@How to choose a tent</h1><p>@@A tent for one person should weigh less than two kilos.</p><div class="ad-slot">Advertisement: Save 20% on all boots today</div>
<p>@@Look at the floor as well, because it is the part that wears out first.</p></main>""",
    "login": """<form action=/login>User name <input> Password <input type=password> <button>Log in</button></form><div id="main"><h2>@@Meeting of the chess club</h2>
<p>@@The next meeting takes place on Friday at seven in the back room of the library.</p></div>""",
    "header title": """<div class="site"><h1 class="site-title"><a href="/">Stones and Rivers</a></h1><p class="site-description">A geology blog</p></div><article class="hentry"><header><h2>@@Reading a river bank</h2></header>
<div class="entry-content"><p>@@Each layer in the bank tells of one flood, and the thick ones are the great floods.</p></div></article><div id="colophon">Proudly powered by WordPress</div>""",
    "breadcrumb": """<ol class="breadcrumb"><li><a href=/>Home</a></li><li><a href=/g>Guides</a></li></ol><div class="guide"><h1>@@Painting a wooden fence</h1><p>@@Clean the wood with a stiff brush before you start.</p>
<p>@@Two thin coats last longer than one thick coat, and they dry faster too.</p></div>""",
    "related": """<div class="c"><h1>@@A quiet year for the volcano</h1><p>@@Scientists measured fewer than ten small earthquakes during the whole year.</p></div><div class="more"><h3>More stories</h3><ul><li><a href=1>Snow closes the pass</a></li>
<li><a href=2>New ferry arrives</a></li><li><a href=3>School wins prize</a></li></ul></div>""",
    "centered": """<center><font size=5>@@My first telescope</font></center><p>@@It was a cheap one with a plastic lens, but I saw the rings of Saturn with it.<p>@@Since then I have built four of my own.<hr><center><a href=index.html>Back to the main page</a></center>""",
    "faq": """<div class="navbar"><a href=/>Shop</a><a href=/faq>FAQ</a></div><div class="faq"><h1>@@Questions about delivery</h1><h3>@@How long does it take?</h3><p>@@Most parcels arrive within three working days.</p>
<h3>@@Can I change the address?</h3><p>@@Yes, as long as the parcel has not left our warehouse.</p></div>""",
}
