"""Given names that people are found by, by script and gender.

English, German, French, Spanish and Italian ones, and Russian and Greek
ones in their own scripts.  Names that are mostly other words at the start of
a sentence (Will, May, Hope) are left out.
"""

FOUND_NAMES = {
    ("latin", "f"): """
        Abigail Ada Adela Adriana Adrienne Agata Agathe Agnes Agnès Aisha Alba Alejandra Alessandra Alessia Alexandra Alexis Alice Alicia
        Alina Allison Alma Almudena Amanda Amber Amelia Amélie Amparo Amy Ana Anaïs Andrea Angela Ángela Angélica Angelika Angelina Anita
        Anja Anke Ann Anna Anne Annette Annie Annika Antje Antonia Araceli Ariana Ashley Astrid Aurélie Aurora Ava Barbara Bárbara
        Beate Beatrice Béatrice Beatriz Begoña Belén Bernadette Bertha Beth Bethany Betty Beverly Bianca Birgit Blanca Bonnie Brenda
        Brigitte Brittany Camila Camille Candela Carina Carla Carmen Carol Carole Carolina Caroline Carolyn Catalina Catherine Cathy
        Cécile Cecilia Céline Chantal Charlotte Cheryl Chiara Chloé Chloe Christa Christiane Christina Christine Cindy Claire Clara
        Claudia Clémence Colette Concepción Connie Consuelo Corinne Cornelia Cristina Cynthia Dagmar Daniela Danielle Daphne Deborah
        Debra Delphine Denise Diana Diane Dolores Donna Dora Doris Dorothea Dorothy Edith Eileen Elaine Eleanor Elena Eleonora Elisa
        Elisabeth Élise Elizabeth Elke Ella Ellen Éloïse Elsa Elvira Émilie Emilia Emily Emma Encarnación Erica Erika Erin Esperanza
        Esther Estelle Eugenia Eva Evelyn Fabienne Fatima Fátima Federica Felicia Fernanda Fiona Florence Frances Francesca Francisca
        Franziska Françoise Frieda Gabriela Gabriele Gabrielle Gemma Geneviève Gerda Gertrud Gina Gisela Giulia Gloria Grace
        Greta Guadalupe Gudrun Hannah Hanna Hannelore Heather Heidi Heike Helen Helena Helene Hélène Helga Henriette Hilda Hildegard Ida
        Ilse Imke Ines Inés Inge Ingeborg Ingrid Irene Irène Irina Iris Irma Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice
        Janine Jasmin Jasmine Jeanne Jennifer Jenny Jessica Jill Jimena Joan Joanna Joanne Johanna Josefa Josefina Joséphine
        Joyce Juana Judith Judy Julia Julie Juliette Justine Jutta Karen Karin Karina Karla Katharina Katherine Kathleen Kathryn Kathy
        Katie Katja Katrin Kayla Kelly Kerstin Kimberly Kirsten Klara Kristen Kristin Larissa Laura Lauren Laurence Lea Léa Lena Leonie
        Léonie Leonor Leticia Lidia Lieselotte Lily Linda Lisa Lola Lorena Lori Louise Lourdes Lucia Lucía Lucie Lucy Luisa Luise Lydia
        Madeleine Madison Magali Magdalena Maike Manon Manuela Margaret Margarete Margarita Margot Marguerite Maria María Marian
        Marianne Marie Mariana Marina Marion Marisa Marisol Marlene Marta Martha Martina Martine Mary Mathilde Maureen Megan Melanie
        Mélanie Melissa Mercedes Mia Michaela Michele Michelle Miriam Mireille Molly Monica Mónica Monika Monique Montserrat Muriel
        Nadia Nadine Nancy Natalia Natalie Nathalie Nerea Nicole Nina Noelia Noémie Nora Nuria Océane Odette Olga Olivia Paloma Pamela
        Patricia Paula Pauline Peggy Penelope Petra Phyllis Pilar Priscilla Rachel Raquel Rebecca Regina Renata Renate Rita Roberta
        Rocío Romina Rosa Rosalía Rosario Rose Rosemarie Rosemary Ruth Sabine Sabrina Samantha Sandra Sara Sarah Sharon Sheila Shirley
        Sibylle Silke Silvia Simone Sofia Sofía Soledad Solène Sonia Sonja Sophia Sophie Stefanie Stella Stephanie Stéphanie Susan
        Susana Susanna Susanne Suzanne Svenja Sylvia Sylvie Tamara Tania Tanja Tara Tatiana Teresa Thérèse Theresa Tiffany Tina Tracy
        Ulrike Ursula Úrsula Ute Valentina Valeria Valérie Vanessa Vera Verena Verónica Veronica Veronika Véronique Victoria Viktoria
        Violeta Virginia Virginie Vivian Viviane Wendy Wilma Ximena Yolanda Yvette Yvonne Zoe Zoé""",
    ("latin", "m"): """
        Aaron Adam Adolfo Adrian Adrián Adrien Agustín Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alexis
        Alfonso Alfred Alfredo Ali Alois Álvaro Amadeo Anders André Andre Andreas Andrés Andrew Ángel Anthony Antoine Anton Antonio Armand
        Armando Arnaud Arnold Arthur Arturo Axel Baptiste Bastien Ben Benedikt Benjamin Benjamín Benoît Bernard Bernardo Bernd Bernhard
        Bertrand Bill Björn Bob Boris Bradley Brandon Brian Bruce Bruno Bryan Carl Carlo Carlos Carsten César Charles Chris Christian
        Christoph Christophe Christopher Claude Claudio Clemens Clément Craig Cristian Cyril Damien Dan Daniel Dave David Dean Dennis
        Denis Detlef Didier Diego Dieter Dietmar Dietrich Dirk Dominik Dominique Donald Douglas Dylan Eberhard Eckhard Edgar Eduardo
        Edward Edwin Emilio Emmanuel Enrico Enrique Eric Éric Erich Erik Ernesto Ernst Erwin Esteban Étienne Eugen Eugene Fabian Fabien
        Fabrice Federico Felipe Felix Félix Fernando Florian Francesco Francis Francisco Franck François Frank Franz Fred Frédéric
        Frederick Friedrich Fritz Gabriel Gaël Gary Georg George Georges Gerald Gérard Gerardo Gerd Gerhard Gerry Gilbert Gilles Giovanni
        Giuseppe Gonzalo Gottfried Grégory Gregory Guido Guillaume Guillermo Günter Günther Gustav Gustavo Guy Hans Harald Harold Harry
        Hartmut Hector Héctor Heiko Heiner Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert Hermann Hervé Holger Horst Howard
        Hubert Hugo Hugues Ian Ignacio Igor Ingo Isaac Ismael Iván Jack Jacob Jacques Jaime Jakob James Jan Jason Javier Jeff Jeffrey
        Jens Jean Jeremy Jérémy Jérôme Jerry Jesse Jesús Jim Joachim Joaquín Jochen Joe Joel Joël Johann Johannes John Johnny Jon Jonas
        Jonathan Jordi Jorge Jörg José Jose Josef Joseph Joshua Josué Juan Jules Julian Julián Julien Julio Julius Jürgen Justin Kai
        Karl Karsten Keith Kenneth Kevin Klaus Konrad Konstantin Kurt Kyle Larry Lars Laurent Lawrence Léo Leo Leon Léon Leonard Leonardo
        Lionel Loïc Lorenzo Lothar Louis Luc Luca Lucas Ludovic Ludwig Luigi Luis Lukas Lutz Manfred Manuel Marc Marcel Marcelo Marco
        Marcos Marcus Mario Mark Marko Markus Martin Martín Marvin Mateo Mathias Mathieu Matteo Matthew Matthias Matthieu Maurice Mauricio
        Max Maxime Maximilian Michael Michel Miguel Mike Mohamed Mohammed Moritz Nathan Nicholas Nick Nicolas Nicolás Niels Niklas Nils
        Noah Norbert Oliver Olivier Omar Oscar Óscar Oskar Otto Pablo Paolo Pascal Patrice Patricio Patrick Paul Pedro Peter Philip
        Philipp Philippe Pierre Quentin Rafael Rainer Ralf Ralph Ramón Raphaël Raúl Raymond Reinhard Rémi Rémy René Ricardo Richard
        Robert Roberto Rodolfo Rodrigo Roger Roland Rolf Roman Romain Ronald Rubén Rudolf Russell Ryan Salvador Sam Samuel Santiago Scott
        Sean Sebastian Sebastián Sébastien Serge Sergio Siegfried Simon Simón Stefan Stephan Stéphane Stephen Steve Steven Sven Sylvain
        Terry Théo Theodor Thibault Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomás Torsten Tyler Udo Ulrich Uwe Valentin
        Vicente Victor Víctor Viktor Vincent Volker Walter Werner Wilhelm William Willi Wolfgang Xavier Yann Yannick Yves Zachary""",
    ("cyrillic", "f"): """
        Александра Алина Алиса Алла Анастасия Анжела Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана
        Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина Ксения Лариса Лидия Любовь Людмила
        Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Раиса Регина Светлана София Софья Тамара Татьяна Ульяна
        Юлия Яна""",
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
        Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл
        Константин Лев Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Петр Роман Руслан Семён Сергей Станислав Степан Тимофей
        Тимур Фёдор Эдуард Юрий Яков Ярослав""",
    ("greek", "f"): """
        Αγγελική Αθηνά Αικατερίνη Αλεξάνδρα Αναστασία Άννα Αντωνία Βασιλική Βικτώρια Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ελευθερία
        Ευαγγελία Ευγενία Ζωή Ιωάννα Καλλιόπη Κατερίνα Κωνσταντίνα Μαργαρίτα Μαρία Μαρίνα Νίκη Όλγα Παναγιώτα Παρασκευή Σοφία Σταυρούλα
        Φωτεινή Χριστίνα Χρυσούλα""",
    ("greek", "m"): """
        Αθανάσιος Αλέξανδρος Αλέξης Ανδρέας Αντώνης Απόστολος Βαγγέλης Βασίλης Γεώργιος Γιάννης Γιώργος Γρηγόρης Δημήτρης Δημήτριος
        Ευάγγελος Ηλίας Θανάσης Θεόδωρος Ιωάννης Κώστας Κωνσταντίνος Λευτέρης Μάριος Μιχάλης Νίκος Νικόλαος Παναγιώτης Παύλος Πέτρος
        Σπύρος Σταύρος Στέλιος Σωτήρης Χρήστος""",
}
FOUND_NAMES = {key: names.split() for key, names in FOUND_NAMES.items()}
