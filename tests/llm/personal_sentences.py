"""Hand-written test sentences with PII spans marked by guillemets. All values are synthetic."""

SENTENCES = (
    "Phone: «2025550143», «2025550144», «2025550145»",
    "«078051120» is her SSN",
    "Teléfono: «612345678»",
    "If the boiler fails again, give the caretaker a ring on «07700 900123» before noon.",
    "I lost my wallet, so try my cell, «4155550198», instead.",
    "Dana's landline has changed to «555-0172».",
    "«3125550117» is the best number to call after six.",
    "Emergency contacts\n«646-555-0111»\n«646-555-0190»",
    "Questions about the invoice? Ring «(503) 555-0164».",
    "She scribbled «617-555-0136» on a napkin and left.",
    "The applicant's social security number, «219 09 9999», did not match.",
    "Employee 14 | SSN «457-55-5462» | DOB «04/12/1979»",
    "He travelled on passport «C03005988» last spring.",
    "Their national insurance number reads «QQ123456C».",
    "Grandma was born in Cork on «March 17, 1934».",
    "Patient DOB «1962-11-08», admitted 2021-02-03.",
    "Just charge my Visa, «4716108999716532», for the rest.",
    "The thief used «5425-2334-3010-9904» twice that night.",
    "Wire the deposit to «DE89 3704 0044 0532 0130 00» by Friday.",
    "Send the invoice to «maria [at] example [dot] org», please.",
    "Bug reports go to «tom at example dot net».",
    "The login came from «2001:db8:85a3::8a2e:370:7334» at dawn.",
    "Sie erreichen Frau Krause tagsüber unter «030 23125456».",
    "Seine neue Handynummer: «015123456789» oder «017612345678».",
    "Herr Vogel, geboren am «23.06.1958» in Kassel, lebt allein.",
    "Bitte die Steuer-ID «86095742719» im Formular eintragen.",
    "«0221/4710123» ist das Telefon im Büro meiner Mutter.",
    "Vous pouvez me joindre le soir au «06 39 98 12 34».",
    "Madame Roux, née le «5 juillet 1971» à Lyon, a signé.",
    "Son numéro de sécurité sociale est le «2 71 07 69 123 456 78».",
    "Laissez un message sur mon portable («0639981234»).",
    "Virement sur le compte «FR76 3000 6000 0112 3456 7890 189», merci.",
    "Si no estoy en casa, llámame al móvil «655 123 456».",
    "El titular, con DNI «12345678Z», firmó ayer.",
    "Mi abuelo nació el «12 de octubre de 1940» en Vigo.",
    "«911234567» y «911234568» son los teléfonos de mi tía.",
    "The cell count was 1234567890",
    "Your order 4155550198 left our warehouse this morning.",
    "The video passed 1250000000 views in a week.",
    "Use seed 123456789 to reproduce the figure.",
    "The archive holds 8589934592 bytes.",
    "The treaty was signed on March 17, 1948.",
    "Last modified 2019-07-23 by the night shift.",
    "This phone's serial number is 3569380356.",
    "We sold 23500000 phones last year.",
    "Upgrade from 10.4.12 to 11.0.3 first.",
    "See ISBN 978-0-306-40615-7 for the proof.",
    "Replace part 402-118-7730 if the pump rattles.",
    "The summit lies at 46.5583102, 7.8351117.",
    "Have a look at example.com for more.",
    "The epoch time 1700000000 fell on a Tuesday.",
    "The first primes above a billion are 1000000007, 1000000009 and 1000000021.",
    "Call me tomorrow. The answer is 299792458, by the way.",
    "The meeting ran from 09:15:00 until 10:45:30.",
    "Ihre Bestellnummer 3023125456 steht auf dem Lieferschein.",
    "Die Stadt hatte damals 3645000 Einwohner.",
    "Das Gesetz trat am 23.06.1958 in Kraft.",
    "Votre colis 0639981234 arrivera demain.",
    "Le musée a ouvert le 5 juillet 1971.",
    "La factura 911234567 sigue pendiente.",
    "El puente costó 125000000 euros.",
)
